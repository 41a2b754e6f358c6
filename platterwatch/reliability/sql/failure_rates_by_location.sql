SELECT (4 - bit_count(grouping(datacenter, cluster_id, vault_id, pod_id)))::INT AS depth,
       datacenter, cluster_id, vault_id, pod_id,
       count(*) AS drive_days,
       count(*) FILTER (failure = 1) AS failures,
       100 * failures / (drive_days / 365) AS annual_failure_rate
FROM drive_stats
GROUP BY ROLLUP (datacenter, cluster_id, vault_id, pod_id)
HAVING drive_days > 0
