SELECT model, serial_number, failed_day,
       count(*) AS later_rows,
       count(*) FILTER (failure = 1) AS later_failures,
       max(day) AS last_day
FROM dated JOIN lives USING (model, serial_number)
WHERE day > failed_day
GROUP BY model, serial_number, failed_day
