WITH names AS (
    SELECT unit_id, column_name, len(header_names) AS width, min(position) AS position
    FROM header_cells JOIN unit_headers USING (unit_id)
    WHERE column_name != ''
    GROUP BY unit_id, column_name, width
)
SELECT column_name,
       column_name IN (SELECT column_name FROM table_columns) AS is_known,
       count(DISTINCT unit_id) AS units,
       min(unit_id) AS first_unit_id,
       max(unit_id) AS last_unit_id,
       count(row_no) AS records,
       count(cell) AS filled
FROM names LEFT JOIN record_cells USING (unit_id, width, position)
GROUP BY column_name
