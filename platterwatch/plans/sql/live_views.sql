SELECT stage, model,
       count(*) AS drive_days,
       nullif(count(*) FILTER (failure = 1), 0) AS failures,
       100 * failures / (drive_days / 365) AS annual_failure_rate
FROM (SELECT 'before' AS stage, model, failure FROM drive_stats UNION ALL SELECT 'after', model, failure FROM extended)
GROUP BY stage, model
