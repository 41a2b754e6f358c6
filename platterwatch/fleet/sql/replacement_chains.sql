WITH RECURSIVE drives AS (
    SELECT model, serial_number, vault_id, pod_id, pod_slot_num, day,
           max(if(failure = 1, 1, 0)) OVER (PARTITION BY model, serial_number) AS failed
    FROM placed
    QUALIFY day = min(day) OVER (PARTITION BY model, serial_number)
),
links AS (
    SELECT drives.model, drives.serial_number, failed, earlier.model AS old_model, earlier.serial_number AS old_serial
    FROM drives
    LEFT JOIN placed AS earlier
           ON earlier.vault_id = drives.vault_id AND earlier.pod_id = drives.pod_id
          AND earlier.pod_slot_num = drives.pod_slot_num AND earlier.day < drives.day
    QUALIFY row_number() OVER (
        PARTITION BY drives.model, drives.serial_number ORDER BY earlier.day DESC, old_model, old_serial
    ) = 1
),
chains AS (
    SELECT model, serial_number, model AS origin_model, serial_number AS origin_serial_number,
           0 AS generation, 0 AS failed_before, failed
    FROM links
    WHERE old_model IS NULL
    UNION ALL
    SELECT links.model, links.serial_number, origin_model, origin_serial_number,
           generation + 1, failed_before + chains.failed, links.failed
    FROM chains JOIN links ON old_model = chains.model AND old_serial = chains.serial_number
)
SELECT * EXCLUDE (failed) FROM chains
