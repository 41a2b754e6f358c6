SELECT model,
       count(*) AS drive_days,
       count(*) FILTER (failure = 1) AS failures,
       100 * failures / (drive_days / 365) AS annual_failure_rate
FROM extended
GROUP BY model
HAVING failures > 0
