WITH attributes AS (SELECT unnest([5, 9, 12, 187, 188, 194, 197, 198]) AS attribute_no),
logs AS (
    SELECT *, ln(1e0 + greatest(raw_value, 0)) AS x FROM raw_readings NATURAL JOIN attributes WHERE raw_value >= 0
),
points AS (
    SELECT a.attribute_no AS attribute_a, b.attribute_no AS attribute_b, a.x, b.x AS y
    FROM logs AS a JOIN logs AS b USING (date, model, serial_number)
)
SELECT attribute_a, attribute_b,
       count(x) AS row_count,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM attributes AS a (attribute_a)
JOIN attributes AS b (attribute_b) ON attribute_a < attribute_b
LEFT JOIN points USING (attribute_a, attribute_b)
GROUP BY attribute_a, attribute_b
