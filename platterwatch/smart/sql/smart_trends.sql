SELECT model, serial_number, day AS report_day,
       if(smart_5_raw >= 0, smart_5_raw - min(smart_5_raw) FILTER (smart_5_raw >= 0) OVER last_7, NULL)
           AS reallocated_rise_7,
       max(smart_197_raw) OVER last_30 AS pending_max_30,
       avg(smart_194_raw) FILTER (smart_194_raw BETWEEN 1 AND 99) OVER last_7 AS celsius_mean_7,
       count(*) FILTER (greatest(smart_5_raw, smart_187_raw, smart_188_raw, smart_197_raw, smart_198_raw) > 0)
           OVER last_30::INT AS warning_days_30
FROM dated
WINDOW last_7 AS (PARTITION BY model, serial_number ORDER BY day RANGE 6 PRECEDING),
       last_30 AS (PARTITION BY model, serial_number ORDER BY day RANGE 29 PRECEDING)
