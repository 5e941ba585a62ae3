-- The data lines of the station files as readings, each with its problem or null.
-- uses: weather_line_fields
WITH checked AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(fields[1], '\d\d\.\d\d\.\d{4} ([01]\d|2[0-3]):\d\d')
            THEN try_strptime(fields[1], '%d.%m.%Y %H:%M')
        END AS local_time,
        try_cast(fields[2] AS DOUBLE) AS temperature,
        try_cast(fields[7] AS DOUBLE) AS w_speed,
        try_cast(fields[8] AS DOUBLE) AS max_gws,
        nullif(fields[9], '') AS w_phenomena,
        CASE
            WHEN len(fields) < 9 THEN 'too_few_fields'
            WHEN local_time IS NULL OR year(local_time) < 1 THEN 'bad_time'
            WHEN NOT list_bool_and([
                f = ''
                OR (
                    regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(f AS DOUBLE)) IS TRUE
                )
                FOR f IN list_select(fields, [2, 7, 8])
            ]) THEN 'bad_number'
        END AS fault
    FROM weather_line_fields
    WHERE line_no > 7
)
SELECT
    *,
    coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'repeated_key' END) AS problem
FROM checked
WINDOW rivals AS (PARTITION BY icao_code, local_time, fault ORDER BY delivery_id DESC, line_no DESC)
