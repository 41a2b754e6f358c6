WITH peaks AS (
    SELECT attribute_no, failed, max(raw_value) AS peak
    FROM raw_readings JOIN dated USING (date, model, serial_number) JOIN lives USING (model, serial_number)
    WHERE day < end_day
    GROUP BY model, serial_number, attribute_no, failed
)
SELECT attribute_no, threshold,
       count(*) FILTER (failed AND peak >= threshold) AS caught,
       count(*) FILTER (NOT failed AND peak >= threshold) AS false_alarms,
       (SELECT count(failed_day) FROM lives) - caught AS missed,
       caught / nullif(caught + false_alarms, 0) AS rule_precision,
       caught / (SELECT nullif(count(failed_day), 0) FROM lives) AS rule_recall
FROM (
    SELECT attribute_no, unnest([1, 2, 5, 10, 20, 50, 100]) AS threshold
    FROM (SELECT unnest([5, 187, 188, 197, 198]) AS attribute_no)
)
LEFT JOIN peaks USING (attribute_no)
GROUP BY attribute_no, threshold
