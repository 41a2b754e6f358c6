SELECT failed.model, failed.serial_number, failed.day AS failed_day,
       count(warned.day) AS warning_days,
       min(warned.day) AS first_warning_day,
       max(warned.day) AS last_warning_day
FROM dated_fed AS failed
LEFT JOIN (
    FROM dated_fed WHERE greatest(smart_5_raw, smart_187_raw, smart_188_raw, smart_197_raw, smart_198_raw) > 0
) AS warned
       ON warned.model = failed.model AND warned.serial_number = failed.serial_number
      AND failed.day - warned.day BETWEEN 1 AND 14
WHERE failed.failure = 1
GROUP BY failed.model, failed.serial_number, failed.day
