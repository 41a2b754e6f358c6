SELECT attribute_no,
       (failed_day - day)::INT AS days_before,
       count(*) AS drives,
       count(*) FILTER (raw_value > 0) / drives AS positive_share,
       list(raw_value ORDER BY raw_value)[(drives + 1) // 2] AS raw_median,
       list(raw_value ORDER BY raw_value)[(9 * drives + 9) // 10] AS raw_p90
FROM raw_readings JOIN dated USING (date, model, serial_number) JOIN lives USING (model, serial_number)
WHERE attribute_no IN (5, 187, 188, 197, 198) AND failed_day - day BETWEEN 0 AND 60
GROUP BY attribute_no, days_before
