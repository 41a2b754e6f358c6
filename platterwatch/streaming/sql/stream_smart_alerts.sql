SELECT load_seq, split_part(name, '_', 2)::INT AS attribute_no, model, serial_number, date, raw_value,
       greatest(max(raw_value) OVER earlier, 0) AS previous_high
FROM incoming_stats
UNPIVOT (raw_value FOR name IN (smart_5_raw, smart_187_raw, smart_188_raw, smart_197_raw, smart_198_raw))
WINDOW earlier AS (
    PARTITION BY model, serial_number, name ORDER BY load_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY raw_value > previous_high
