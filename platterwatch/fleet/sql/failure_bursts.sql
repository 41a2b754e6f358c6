WITH failed AS (SELECT vault_id, pod_id, model, serial_number, day FROM dated WHERE failure = 1),
starts AS (
    SELECT DISTINCT vault_id, day AS first_day
    FROM failed
    WHERE NOT EXISTS (
        FROM failed AS other WHERE other.vault_id = failed.vault_id AND failed.day - other.day BETWEEN 1 AND 3
    )
)
SELECT failed.vault_id, first_day,
       max(day) AS last_day,
       count(*) AS failures,
       count(DISTINCT (model, serial_number)) AS drives,
       count(DISTINCT model) AS models,
       count(DISTINCT pod_id) AS pods
FROM failed ASOF JOIN starts ON failed.vault_id = starts.vault_id AND day >= first_day
GROUP BY failed.vault_id, first_day
HAVING drives >= 2
