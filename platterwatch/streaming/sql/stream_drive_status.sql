SELECT model, serial_number, day AS last_day,
       count(*) OVER drive AS days_reported,
       min(day) FILTER (failure = 1) OVER drive AS failed_day,
       vault_id, smart_5_raw, smart_9_raw, smart_197_raw
FROM dated_fed
WINDOW drive AS (PARTITION BY model, serial_number)
QUALIFY day = max(day) OVER drive
