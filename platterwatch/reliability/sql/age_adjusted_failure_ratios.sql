SELECT model,
       count(*) AS drive_days,
       count(*) FILTER (failure = 1) AS failures,
       sum(band_rate) AS expected_failures,
       failures / nullif(expected_failures, 0) AS failure_ratio
FROM (
    SELECT model, failure, avg(if(failure = 1, 1, 0)) OVER (PARTITION BY smart_9_raw // 4380) AS band_rate
    FROM drive_stats
    WHERE smart_9_raw >= 0
)
GROUP BY model
