WITH sizes AS (
    SELECT model, ((capacity_bytes::HUGEINT + 500000000000) // 1000000000000)::BIGINT AS capacity_tb
    FROM drive_stats
    WHERE capacity_bytes > 0
    GROUP BY model, capacity_bytes
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, capacity_bytes DESC) = 1
),
models AS (
    SELECT model, count(*) AS drive_days, count(*) FILTER (failure = 1) AS failures FROM drive_stats GROUP BY model
)
SELECT model, capacity_tb,
       row_number() OVER (PARTITION BY capacity_tb ORDER BY failures / drive_days, drive_days DESC, model)::INT
           AS size_rank,
       drive_days, failures,
       100 * failures / (drive_days / 365) AS annual_failure_rate
FROM models JOIN sizes USING (model)
WHERE drive_days >= 100
