WITH failure_times AS (
    SELECT duration_days AS t, count(*) AS d,
           (SELECT count(*) FROM lives AS other WHERE other.duration_days >= lives.duration_days) AS total
    FROM lives
    WHERE failed
    GROUP BY duration_days
),
terms AS (
    SELECT model, d, total, count(*) / total AS share
    FROM lives JOIN failure_times ON duration_days >= t
    GROUP BY model, t, d, total
)
SELECT model, observed,
       coalesce(sum(d * share), 0) AS expected,
       coalesce(sum(if(total > 1, d * share * (1 - share) * (total - d) / (total - 1), 0)), 0) AS score_variance,
       (observed - expected) ** 2 / nullif(score_variance, 0) AS chi_square
FROM (SELECT model, count(failed_day) AS observed FROM lives GROUP BY model) LEFT JOIN terms USING (model)
GROUP BY model, observed
