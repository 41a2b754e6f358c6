WITH drives AS (SELECT min(day) AS first_day, max(day) AS last_day FROM dated GROUP BY model, serial_number)
SELECT report_day,
       (SELECT count(*) FROM drives WHERE report_day BETWEEN first_day AND last_day) AS in_fleet,
       (SELECT count(*) FROM dated WHERE day = report_day) AS reporting,
       (SELECT count(*) FROM drives WHERE first_day = report_day) AS added,
       (SELECT count(*) FROM drives WHERE last_day = report_day - 1) AS departed,
       (SELECT count(*) FROM dated WHERE day = report_day AND failure = 1) AS failures,
       (SELECT coalesce(sum(capacity_bytes), 0)::DECIMAL(38, 0) FROM dated
        WHERE day = report_day AND capacity_bytes > 0) AS capacity_bytes
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS report_day FROM dated)
