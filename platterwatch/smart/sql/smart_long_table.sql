SELECT date, model, serial_number,
       split_part(name, '_', 2)::INT AS attribute_no,
       max(cell) FILTER (name LIKE '%raw') AS raw_value,
       max(cell) FILTER (name LIKE '%normalized') AS normalized_value
FROM (SELECT date, model, serial_number, COLUMNS('^smart_') FROM drive_stats)
UNPIVOT (cell FOR name IN (COLUMNS('^smart_')))
GROUP BY date, model, serial_number, attribute_no
