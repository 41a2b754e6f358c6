WITH kept AS (
    SELECT *, 'store' AS kept_from FROM drive_stats
    UNION ALL BY NAME
    SELECT *, 'feed' AS kept_from FROM first_fed ANTI JOIN drive_stats USING (date, model, serial_number)
)
SELECT fed.load_seq, date, model, serial_number, kept_from,
       concat_ws(',',
           if(fed.capacity_bytes IS DISTINCT FROM kept.capacity_bytes, 'capacity_bytes', NULL),
           if(fed.failure IS DISTINCT FROM kept.failure, 'failure', NULL),
           if(fed.datacenter IS DISTINCT FROM kept.datacenter, 'datacenter', NULL),
           if(fed.cluster_id IS DISTINCT FROM kept.cluster_id, 'cluster_id', NULL),
           if(fed.vault_id IS DISTINCT FROM kept.vault_id, 'vault_id', NULL),
           if(fed.pod_id IS DISTINCT FROM kept.pod_id, 'pod_id', NULL),
           if(fed.pod_slot_num IS DISTINCT FROM kept.pod_slot_num, 'pod_slot_num', NULL),
           if(fed.is_legacy_format IS DISTINCT FROM kept.is_legacy_format, 'is_legacy_format', NULL),
           if(fed.smart_5_raw IS DISTINCT FROM kept.smart_5_raw, 'smart_5_raw', NULL),
           if(fed.smart_9_raw IS DISTINCT FROM kept.smart_9_raw, 'smart_9_raw', NULL),
           if(fed.smart_187_raw IS DISTINCT FROM kept.smart_187_raw, 'smart_187_raw', NULL),
           if(fed.smart_188_raw IS DISTINCT FROM kept.smart_188_raw, 'smart_188_raw', NULL),
           if(fed.smart_194_raw IS DISTINCT FROM kept.smart_194_raw, 'smart_194_raw', NULL),
           if(fed.smart_197_raw IS DISTINCT FROM kept.smart_197_raw, 'smart_197_raw', NULL),
           if(fed.smart_198_raw IS DISTINCT FROM kept.smart_198_raw, 'smart_198_raw', NULL)
       ) AS changed_columns
FROM incoming_stats AS fed JOIN kept USING (date, model, serial_number)
WHERE changed_columns != ''
