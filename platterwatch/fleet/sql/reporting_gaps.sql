SELECT model, serial_number, gap_start, gap_end,
       (gap_end - gap_start + 1)::INT AS missing_days,
       (missing_days - (SELECT count(DISTINCT day) FROM dated WHERE day BETWEEN gap_start AND gap_end))::INT
           AS fleet_silent_days
FROM (
    SELECT model, serial_number,
           day + 1 AS gap_start,
           lead(day) OVER (PARTITION BY model, serial_number ORDER BY day) - 1 AS gap_end
    FROM dated
)
WHERE gap_end >= gap_start
