SELECT model, serial_number, arrived_at AS last_heard, lead(arrived_at) OVER so_far AS heard_again
FROM incoming_stats
GROUP BY model, serial_number, arrived_at
WINDOW so_far AS (PARTITION BY model, serial_number ORDER BY arrived_at)
QUALIFY coalesce(heard_again, max(arrived_at) OVER ()) > arrived_at + INTERVAL 72 HOURS
    AND sum(count(*) FILTER (failure = 1)) OVER so_far = 0
