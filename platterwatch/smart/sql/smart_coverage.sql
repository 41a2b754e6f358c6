SELECT model, attribute_no,
       count(*) AS readings,
       readings / drive_days AS coverage,
       count(*) FILTER (raw_value != 0) AS nonzero,
       min(raw_value) AS raw_min,
       max(raw_value) AS raw_max,
       avg(raw_value) AS raw_mean
FROM raw_readings JOIN (SELECT model, count(*) AS drive_days FROM drive_stats GROUP BY model) USING (model)
GROUP BY model, attribute_no, drive_days
