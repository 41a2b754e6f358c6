SELECT model,
       count(DISTINCT serial_number) AS drives,
       count(*) AS drive_days,
       count(*) FILTER (failure = 1) AS failures,
       100 * nullif(failures, 0) / (drive_days / 365) AS annual_failure_rate
FROM drive_stats
GROUP BY model
