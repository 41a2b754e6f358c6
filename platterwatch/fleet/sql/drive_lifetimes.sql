SELECT model, serial_number,
       min(day) AS first_day,
       max(day) AS last_day,
       count(*) AS days_reported,
       min(day) FILTER (failure = 1) AS failed_day,
       last(smart_9_raw ORDER BY day) FILTER (smart_9_raw IS NOT NULL) AS power_on_hours,
       CASE WHEN failed_day IS NOT NULL THEN 'failed'
            WHEN last_day = (SELECT max(day) FROM dated) THEN 'active'
            ELSE 'removed' END AS outcome
FROM dated
GROUP BY model, serial_number
