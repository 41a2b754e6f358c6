WITH days AS (
    SELECT model, day, count(*) AS n, count(*) FILTER (failure = 1) AS f FROM dated GROUP BY model, day
),
candidates AS (
    SELECT model, cut.day,
           sum(other.n) FILTER (other.day < cut.day) AS n1, sum(other.f) FILTER (other.day < cut.day) AS f1,
           sum(other.n) FILTER (other.day >= cut.day) AS n2, sum(other.f) FILTER (other.day >= cut.day) AS f2
    FROM days AS cut JOIN days AS other USING (model)
    GROUP BY model, cut.day
    HAVING count(*) FILTER (other.day < cut.day) >= 30 AND count(*) FILTER (other.day >= cut.day) >= 30
       AND sum(other.f) > 0
),
scored AS (
    SELECT *, if(f1 > 0, f1 * ln(f1 / n1), 0) + if(f2 > 0, f2 * ln(f2 / n2), 0)
              - (f1 + f2) * ln((f1 + f2) / (n1 + n2)) AS gain
    FROM candidates
    QUALIFY gain >= max(gain) OVER (PARTITION BY model) - 1e-9
)
SELECT model, day AS shift_day, gain, 36500 * f1 / n1 AS rate_before, 36500 * f2 / n2 AS rate_after
FROM scored
QUALIFY day = min(day) OVER (PARTITION BY model)
