SELECT date, model, serial_number, vault_id,
       smart_194_raw AS celsius,
       median(smart_194_raw) OVER vault AS vault_median,
       count(*) OVER vault AS peers
FROM drive_stats
WHERE vault_id IS NOT NULL AND smart_194_raw BETWEEN 1 AND 99
WINDOW vault AS (PARTITION BY vault_id, date)
QUALIFY peers >= 3 AND celsius >= vault_median + 10
