SELECT serial_number, model, models, count(*) AS drive_days, count(*) FILTER (models_that_date > 1) AS shared_dates
FROM (
    SELECT serial_number, model,
           count(DISTINCT model) OVER (PARTITION BY serial_number) AS models,
           count(DISTINCT model) OVER (PARTITION BY serial_number, date) AS models_that_date
    FROM drive_stats
)
WHERE models > 1
GROUP BY serial_number, model, models
