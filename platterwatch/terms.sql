-- The terms that the jobs' SQL definitions share, in DuckDB's dialect.
WITH dated AS (
    -- Rows of the history whose date is a real day, spelled yyyy-MM-dd.
    SELECT *, try_cast(date AS DATE) AS day
    FROM drive_stats
    WHERE length(date) = 10 AND try_cast(date AS DATE)::VARCHAR = date
),
placed AS (
    SELECT * FROM dated WHERE vault_id IS NOT NULL AND pod_id IS NOT NULL AND pod_slot_num IS NOT NULL
),
lives AS (
    -- A drive lives from its first day to its first failure, or else to its last day.
    SELECT model, serial_number,
           min(day) AS first_day,
           min(day) FILTER (failure = 1) AS failed_day,
           coalesce(failed_day, max(day)) AS end_day,
           failed_day IS NOT NULL AS failed,
           (end_day - first_day + 1)::INT AS duration_days
    FROM dated
    GROUP BY model, serial_number
),
raw_readings AS (
    SELECT date, model, serial_number, split_part(name, '_', 2)::INT AS attribute_no, raw_value
    FROM (SELECT date, model, serial_number, COLUMNS('^smart_\d+_raw$') FROM drive_stats)
    UNPIVOT (raw_value FOR name IN (COLUMNS('^smart_')))
),
first_fed AS (
    -- Per key, the feed's first row in load order.
    SELECT * FROM incoming_stats
    WHERE load_seq IN (SELECT min(load_seq) FROM incoming_stats GROUP BY date, model, serial_number)
),
dated_fed AS (
    SELECT *, try_cast(date AS DATE) AS day
    FROM first_fed
    WHERE length(date) = 10 AND try_cast(date AS DATE)::VARCHAR = date
),
extended AS (
    -- The history after the feed has been added to it.
    SELECT date, model, failure, false AS is_added FROM drive_stats
    UNION ALL
    SELECT date, model, failure, true FROM first_fed ANTI JOIN drive_stats USING (date, model, serial_number)
),
table_columns AS (
    SELECT column_name, row_number() OVER () AS column_no FROM (DESCRIBE drive_stats)
),
header_cells AS (
    SELECT unit_id,
           generate_subscripts(header_names, 1) AS position,
           translate(regexp_replace(coalesce(unnest(header_names), ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS column_name
    FROM unit_headers
),
record_cells AS (
    SELECT unit_id, row_no, len(cells) AS width,
           generate_subscripts(cells, 1) AS position,
           nullif(regexp_replace(unnest(cells), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS cell
    FROM unit_records
),
units AS (
    SELECT unit_id,
           count(row_no) AS records,
           min(row_no) FILTER (len(cells) != coalesce(len(header_names), 0)) AS first_ragged_row,
           CASE WHEN first_ragged_row IS NOT NULL THEN 'malformed'
                WHEN records = 0 THEN 'empty'
                WHEN unit_id IN (SELECT unit_id FROM header_cells LEFT JOIN table_columns USING (column_name)
                                 GROUP BY unit_id HAVING count(DISTINCT column_no) < count(*)) THEN 'bad_header'
                ELSE 'sound' END AS status
    FROM unit_headers LEFT JOIN unit_records USING (unit_id)
    GROUP BY unit_id
),
sound_cells AS (
    -- The cleaned cells of the sound units' records, each under its column.
    SELECT unit_id, row_no, column_name, column_no, cell
    FROM unit_records
    JOIN units USING (unit_id)
    LEFT JOIN record_cells USING (unit_id, row_no)
    LEFT JOIN header_cells USING (unit_id, position)
    LEFT JOIN table_columns USING (column_name)
    WHERE status = 'sound'
)
