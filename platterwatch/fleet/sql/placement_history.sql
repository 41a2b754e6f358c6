WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY model, serial_number ORDER BY day)
              - row_number() OVER (PARTITION BY model, serial_number, vault_id, pod_id, pod_slot_num ORDER BY day)
              AS days_elsewhere
    FROM placed
)
SELECT model, serial_number,
       min(day) AS valid_from,
       vault_id, pod_id, pod_slot_num,
       max(day) AS last_seen,
       count(*) AS days_reported,
       lead(valid_from) OVER (PARTITION BY model, serial_number ORDER BY valid_from) AS valid_to
FROM numbered
GROUP BY model, serial_number, vault_id, pod_id, pod_slot_num, days_elsewhere
