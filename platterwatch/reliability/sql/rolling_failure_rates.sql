SELECT DISTINCT model,
       day AS report_day,
       count(*) OVER recent AS drive_days,
       count(*) FILTER (failure = 1) OVER recent AS failures,
       100 * failures / (drive_days / 365) AS annual_failure_rate
FROM dated
WINDOW recent AS (PARTITION BY model ORDER BY day RANGE 89 PRECEDING)
