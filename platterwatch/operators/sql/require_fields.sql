SELECT unit_id, row_no, len(missing) = 0 AS is_complete, coalesce(array_to_string(missing, ','), '') AS missing_fields
FROM (
    SELECT unit_id, row_no,
           list(if(cell IS NULL, '', column_name)) AS present,
           [name FOR name IN ['date', 'serial_number', 'model', 'capacity_bytes', 'failure']
            IF NOT list_contains(present, name)] AS missing
    FROM sound_cells
    GROUP BY unit_id, row_no
)
