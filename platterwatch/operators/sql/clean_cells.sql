SELECT unit_id, row_no,
       [nullif(cell, '') FOR cell IN stripped] AS cells,
       len([1 FOR pair IN list_zip(written, stripped) IF pair[1] != pair[2]])::INT AS cells_trimmed,
       len([1 FOR cell IN stripped IF coalesce(cell, '') = ''])::INT AS cells_null
FROM (
    SELECT unit_id, row_no, cells AS written,
           [regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR cell IN cells] AS stripped
    FROM unit_records
)
