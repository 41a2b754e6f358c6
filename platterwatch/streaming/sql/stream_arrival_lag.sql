SELECT date_trunc('hour', arrived_at) AS hour_start,
       count(*) AS received,
       count(*) FILTER (load_seq NOT IN (SELECT load_seq FROM first_fed)) AS repeats,
       count(*) FILTER (lag_days IS NULL) AS undated,
       count(*) FILTER (lag_days > 2) AS late,
       max(lag_days)::INT AS max_lag_days
FROM (
    SELECT *, try_cast(date AS DATE) AS day,
           if(length(date) = 10 AND day::VARCHAR = date, arrived_at::DATE - day, NULL) AS lag_days
    FROM incoming_stats
)
GROUP BY hour_start
