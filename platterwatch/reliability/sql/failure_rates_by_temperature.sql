SELECT coalesce(floor(mean_celsius / 5) * 5, -1)::INT AS band_celsius,
       count(*) AS drive_days,
       count(*) FILTER (failure = 1) AS failures,
       100 * failures / (drive_days / 365) AS annual_failure_rate
FROM (
    SELECT failure,
           avg(smart_194_raw) FILTER (smart_194_raw BETWEEN 1 AND 99) OVER (
               PARTITION BY model, serial_number ORDER BY day RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING
           ) AS mean_celsius
    FROM dated
)
GROUP BY band_celsius
