-- The share of rightly ordered pairs follows from the positives' ranks, as in the Mann-Whitney test.
WITH ranked AS (
    SELECT attribute_no,
           end_day - day <= 30 AS is_positive,
           rank() OVER (PARTITION BY attribute_no ORDER BY raw_value)
               + (count(*) OVER (PARTITION BY attribute_no, raw_value) - 1) / 2 AS mid_rank
    FROM raw_readings JOIN dated USING (date, model, serial_number) JOIN lives USING (model, serial_number)
    WHERE end_day - day > 30 OR failed_day - day BETWEEN 1 AND 30
)
SELECT attribute_no,
       count(*) FILTER (is_positive) AS positives,
       count(*) FILTER (NOT is_positive) AS negatives,
       (sum(mid_rank) FILTER (is_positive) - positives * (positives + 1) / 2) / (positives * negatives) AS auc
FROM ranked
GROUP BY attribute_no
HAVING positives > 0 AND negatives > 0
