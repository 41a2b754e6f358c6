SELECT day AS report_day,
       coalesce(datacenter, 'unknown') AS datacenter,
       count(*) AS reporting,
       count(*) FILTER (failure = 1) AS failures,
       count(*) FILTER (greatest(smart_5_raw, smart_187_raw, smart_188_raw, smart_197_raw, smart_198_raw) > 0)
           AS warnings,
       coalesce(sum(capacity_bytes) FILTER (capacity_bytes > 0), 0)::DECIMAL(38, 0) AS capacity_bytes
FROM dated_fed
GROUP BY 1, 2
