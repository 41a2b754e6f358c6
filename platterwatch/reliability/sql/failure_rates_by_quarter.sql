SELECT model,
       date_trunc('quarter', day)::DATE AS quarter_start,
       count(DISTINCT serial_number) AS drives,
       count(*) AS drive_days,
       count(*) FILTER (failure = 1) AS failures,
       100 * failures / (drive_days / 365) AS annual_failure_rate,
       100 * sum(failures) OVER so_far / (sum(drive_days) OVER so_far / 365) AS rate_to_date
FROM dated
GROUP BY model, quarter_start
WINDOW so_far AS (PARTITION BY model ORDER BY quarter_start)
