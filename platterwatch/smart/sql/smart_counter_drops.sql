SELECT model, serial_number, attribute_no, day AS report_day, raw_value,
       lag(day) OVER counter AS previous_day,
       lag(raw_value) OVER counter AS previous_value
FROM raw_readings JOIN dated USING (date, model, serial_number)
WHERE attribute_no IN (5, 9, 12, 187)
WINDOW counter AS (PARTITION BY model, serial_number, attribute_no ORDER BY day)
QUALIFY raw_value < previous_value
