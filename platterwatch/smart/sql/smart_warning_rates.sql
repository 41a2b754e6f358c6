SELECT coalesce(nullif(concat_ws('+', if(smart_5_raw > 0, '5', NULL), if(smart_187_raw > 0, '187', NULL),
                                 if(smart_188_raw > 0, '188', NULL), if(smart_197_raw > 0, '197', NULL),
                                 if(smart_198_raw > 0, '198', NULL)), ''), 'none') AS warning_set,
       count(*) FILTER (failed) AS failed_drives,
       count(*) FILTER (NOT failed) AS other_drives,
       failed_drives / (SELECT nullif(count(*), 0) FROM lives WHERE failed) AS share_of_failed,
       other_drives / (SELECT nullif(count(*), 0) FROM lives WHERE NOT failed) AS share_of_others
FROM dated JOIN lives USING (model, serial_number)
WHERE day = end_day
GROUP BY warning_set
