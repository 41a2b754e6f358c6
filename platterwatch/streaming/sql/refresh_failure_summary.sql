SELECT model,
       date_trunc('month', try_cast(date AS DATE))::DATE AS month_start,
       count(*) AS drive_days,
       count(*) FILTER (failure = 1) AS failures,
       100 * failures / (drive_days / 365) AS annual_failure_rate,
       count(*) FILTER (is_added) AS rows_added
FROM extended
WHERE length(date) = 10 AND try_cast(date AS DATE)::VARCHAR = date
GROUP BY model, month_start
