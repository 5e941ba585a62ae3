WITH typed AS (
    SELECT
        processed_dttm,
        struct_pack(
            is_text := typeof(COLUMNS(* EXCLUDE (row_id, processed_dttm))) = 'VARCHAR',
            shown := COLUMNS(* EXCLUDE (row_id, processed_dttm))::VARCHAR
        )
    FROM raw_flights
),
cells AS (
    SELECT
        processed_dttm,
        column_name,
        CASE WHEN cell.is_text THEN cell.shown END AS text,
        CASE WHEN NOT cell.is_text THEN try_cast(cell.shown AS DOUBLE) END AS number
    FROM typed UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (processed_dttm))))
)
SELECT
    processed_dttm,
    column_name,
    count(*) AS row_cnt,
    count(*) - count(text) - count(number) AS null_cnt,
    count(*) FILTER (text = '') AS empty_cnt,
    count(DISTINCT text) + count(DISTINCT number) AS distinct_cnt,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value,
    max(len(text))::INTEGER AS max_length
FROM cells
GROUP BY ALL
