-- uses: utc_departures
WITH RECURSIVE legs AS (
    SELECT
        row_id,
        tail_num,
        origin_code,
        reason,
        CASE
            WHEN cancelled
                AND lag(cancelled) OVER aircraft
                AND lag(dest_code) OVER aircraft = origin_code
                AND lag(dep_utc) OVER aircraft >= dep_utc - INTERVAL 24 HOUR
            THEN lag(row_id) OVER aircraft
        END AS stranded_by
    FROM utc_departures
    WHERE tail_num != ''
    WINDOW aircraft AS (PARTITION BY tail_num ORDER BY dep_utc, row_id)
),
chains (row_id, root_row_id, root_origin_code, root_reason, depth) AS (
    SELECT row_id, row_id, origin_code, reason, 0 FROM legs WHERE stranded_by IS NULL
    UNION ALL
    SELECT legs.row_id, root_row_id, root_origin_code, root_reason, depth + 1
    FROM chains JOIN legs ON stranded_by = chains.row_id
)
SELECT * EXCLUDE (stranded_by) FROM legs JOIN chains USING (row_id) WHERE depth > 0
