SELECT model,
       date_trunc('month', first_day)::DATE AS cohort_month,
       date_diff('month', first_day, day)::INT AS months_in_service,
       count(DISTINCT serial_number) AS drives,
       count(*) AS drive_days,
       count(*) FILTER (failure = 1) AS failures,
       100 * failures / (drive_days / 365) AS annual_failure_rate
FROM dated JOIN lives USING (model, serial_number)
GROUP BY model, cohort_month, months_in_service
