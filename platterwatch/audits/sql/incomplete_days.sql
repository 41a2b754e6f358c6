WITH days AS (
    SELECT day, count(model) AS row_count
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated)
    LEFT JOIN dated USING (day)
    GROUP BY day
)
SELECT day AS report_day, row_count,
       coalesce(max(row_count) OVER (ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW), 0)
           AS usual_rows,
       if(row_count = 0, 'missing', 'thin') AS finding
FROM days
QUALIFY row_count = 0 OR row_count < usual_rows / 2
