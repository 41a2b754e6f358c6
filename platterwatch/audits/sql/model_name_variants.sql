SELECT model,
       first(model) OVER (alike ORDER BY count(*) DESC, model) AS usual_name,
       count(*) OVER alike AS spellings,
       count(*) AS drive_days,
       count(*) FILTER (failure = 1) AS failures,
       100 * failures / (drive_days / 365) AS annual_failure_rate,
       100 * sum(failures) OVER alike / (sum(drive_days) OVER alike / 365) AS merged_rate
FROM drive_stats
GROUP BY model
WINDOW alike AS (PARTITION BY nfc_normalize(lower(regexp_replace(model, '[\pZ\pC]', '', 'g'))))
QUALIFY spellings > 1
