SELECT model,
       CASE WHEN smart_9_raw >= 0 THEN smart_9_raw // 2190 ELSE -1 END AS age_quarter,
       count(DISTINCT serial_number) AS drives,
       count(*) AS drive_days,
       count(*) FILTER (failure = 1) AS failures,
       100 * failures / (drive_days / 365) AS annual_failure_rate
FROM drive_stats
GROUP BY model, age_quarter
