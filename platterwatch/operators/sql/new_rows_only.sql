SELECT * FROM incoming_stats ANTI JOIN drive_stats USING (date, model, serial_number)
