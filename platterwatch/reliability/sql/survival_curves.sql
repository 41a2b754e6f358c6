SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY model ORDER BY duration_days) AS survival
FROM (
    SELECT model, duration_days,
           (SELECT count(*) FROM lives AS other
            WHERE other.model = lives.model AND other.duration_days >= lives.duration_days) AS at_risk,
           count(failed_day) AS failed,
           count(*) - count(failed_day) AS censored
    FROM lives
    GROUP BY model, duration_days
)
