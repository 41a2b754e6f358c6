WITH usual AS (
    SELECT model, capacity_bytes AS usual_capacity
    FROM drive_stats
    WHERE capacity_bytes > 0
    GROUP BY model, capacity_bytes
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, capacity_bytes DESC) = 1
)
SELECT model, usual_capacity,
       count(*) AS drive_days,
       count(*) FILTER (capacity_bytes IS NULL OR capacity_bytes <= 0) AS no_capacity,
       count(*) FILTER (capacity_bytes > 0 AND capacity_bytes != usual_capacity) AS odd_capacity,
       count(*) FILTER (failure IS NULL OR failure NOT IN (0, 1)) AS odd_failure,
       count(*) FILTER (smart_194_raw NOT BETWEEN 1 AND 99) AS odd_temperature,
       count(*) FILTER (lowest_cell IS NULL) AS no_smart,
       count(*) FILTER (lowest_cell < 0) AS negative_smart
FROM (SELECT *, least(*COLUMNS('^smart_')) AS lowest_cell FROM drive_stats) LEFT JOIN usual USING (model)
GROUP BY model, usual_capacity
