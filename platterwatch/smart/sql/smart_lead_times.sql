WITH warnings AS (
    SELECT model, serial_number, day, attribute_no
    FROM raw_readings JOIN dated USING (date, model, serial_number) JOIN lives USING (model, serial_number)
    WHERE attribute_no IN (5, 187, 188, 197, 198) AND raw_value > 0 AND day <= end_day
)
SELECT model, serial_number, failed_day,
       min(day) AS first_warning_day,
       (failed_day - min(day))::INT AS lead_days,
       first(attribute_no ORDER BY day, attribute_no) AS first_attribute,
       count(DISTINCT day) AS warning_days
FROM lives LEFT JOIN warnings USING (model, serial_number)
WHERE failed
GROUP BY model, serial_number, failed_day
