SELECT brand,
       count(DISTINCT model) AS models,
       count(*) AS drive_days,
       count(*) FILTER (failure = 1) AS failures,
       100 * failures / (drive_days / 365) AS annual_failure_rate
FROM (
    SELECT model, failure,
           coalesce((SELECT brand FROM brand_prefixes
                     WHERE starts_with(model, model_prefix) AND brand IS NOT NULL
                     ORDER BY length(model_prefix) DESC, brand LIMIT 1), 'unknown') AS brand
    FROM drive_stats
)
GROUP BY brand
