SELECT unit_id, row_no,
       max(cell) FILTER (column_name = 'date') AS date,
       max(cell) FILTER (column_name = 'serial_number') AS serial_number,
       max(cell) FILTER (column_name = 'model') AS model,
       max(cell) FILTER (column_name = 'capacity_bytes') AS capacity_bytes,
       max(cell) FILTER (column_name = 'failure') AS failure,
       max(cell) FILTER (column_name = 'datacenter') AS datacenter,
       max(cell) FILTER (column_name = 'cluster_id') AS cluster_id,
       max(cell) FILTER (column_name = 'vault_id') AS vault_id,
       max(cell) FILTER (column_name = 'pod_id') AS pod_id,
       max(cell) FILTER (column_name = 'pod_slot_num') AS pod_slot_num,
       max(cell) FILTER (column_name = 'is_legacy_format') AS is_legacy_format,
       coalesce(string_agg(column_name || '=' || cell, ';' ORDER BY column_no) FILTER (column_no > 11), '') AS smart
FROM sound_cells
GROUP BY unit_id, row_no
