SELECT gone.model, gone.serial_number, gone.day AS failed_day, gone.vault_id,
       later.model AS new_model, later.serial_number AS new_serial_number, (later.day - gone.day)::INT AS wait_days
FROM placed AS gone
LEFT JOIN placed AS later
       ON later.vault_id = gone.vault_id AND later.pod_id = gone.pod_id AND later.pod_slot_num = gone.pod_slot_num
      AND later.day > gone.day AND later.serial_number != gone.serial_number
WHERE gone.failure = 1
QUALIFY row_number() OVER (
    PARTITION BY gone.model, gone.serial_number, gone.day ORDER BY later.day, later.model, later.serial_number
) = 1
