-- Every line of the flight files, split into fields and checked.
SELECT
    *,
    nullif(regexp_extract(file_name, '^T_ONTIME_REPORTING-(\d{4}-\d\d)\.csv$', 1), '')
        AS year_month,
    [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields,
    regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){30}')
    AND list_bool_and([
        f IS NULL
        OR (regexp_full_match(f, ' *[+-]?\d+ *') AND try_cast(f AS INTEGER) IS NOT NULL)
        FOR f IN list_select(fields, [1, 2])
    ])
    AND list_bool_and([
        f IS NULL
        OR (
            regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(f AS DOUBLE)) IS TRUE
        )
        FOR f IN list_select(fields, [13, 14, 19, 20, 21, 23, 24, 25, 26, 27, 28, 29, 30])
    ]) AS well_formed
FROM flight_lines
