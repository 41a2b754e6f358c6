WITH odd AS (
    SELECT date, model, serial_number,
           CASE WHEN regexp_full_match(date, '\d{4}-\d\d?-\d\d?') AND date >= '0001' THEN try_cast(date AS DATE)
                WHEN regexp_full_match(date, '\d\d?/\d\d?/\d\d')
                THEN try_cast(regexp_replace(date, '(.*)/(.*)/(.*)', '20\3-\1-\2') AS DATE) END AS day
    FROM drive_stats
    WHERE date NOT IN (SELECT date FROM dated)
)
SELECT odd.date, day AS meant_day, count(*) AS row_count, count(dated.date) AS double_counted
FROM odd LEFT JOIN dated USING (model, serial_number, day)
GROUP BY odd.date, day
