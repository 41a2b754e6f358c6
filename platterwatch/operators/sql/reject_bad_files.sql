SELECT unit_id, status, records, first_ragged_row, if(status = 'sound', records, 0) AS records_passed FROM units
