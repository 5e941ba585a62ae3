-- uses: aircraft_legs
WITH RECURSIVE links AS (
    SELECT leg.row_id, leg.previous_row_id
    FROM aircraft_legs AS leg
    JOIN aircraft_legs AS inbound ON inbound.row_id = leg.previous_row_id
    WHERE leg.late_aircraft_delay_min > 0
        AND inbound.arr_delay_min > 0
        AND inbound.dest_code = leg.origin_code
        AND leg.dep_utc <= inbound.dep_utc + INTERVAL 24 HOUR
),
chains AS (
    SELECT row_id, previous_row_id AS root_row_id, 1 AS depth
    FROM links
    WHERE previous_row_id NOT IN (SELECT row_id FROM links)
    UNION ALL
    SELECT links.row_id, root_row_id, depth + 1
    FROM chains JOIN links ON links.previous_row_id = chains.row_id
)
SELECT
    chains.*,
    leg.tail_num,
    leg.late_aircraft_delay_min,
    root.origin_code AS root_origin_code,
    (root.weather_delay_min > 0) IS TRUE AS weather_rooted
FROM chains
JOIN aircraft_legs AS leg ON leg.row_id = chains.row_id
JOIN aircraft_legs AS root ON root.row_id = root_row_id
