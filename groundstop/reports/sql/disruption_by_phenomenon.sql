-- uses: weather_in_force
WITH split AS (
    SELECT
        *,
        list_distinct([
            nullif(lower(trim(piece, ' ')), '') FOR piece IN string_split(w_phenomena, ',')
        ]) AS pieces
    FROM weather_in_force
    WHERE reading_time IS NOT NULL
)
SELECT
    phenomenon,
    count(*) AS departure_cnt,
    count(*) FILTER (cancelled) AS cancelled_cnt,
    count(*) FILTER (weather_cancelled) AS weather_cnt,
    count(*) FILTER (weather_delayed) AS weather_delayed_cnt,
    avg(cancelled::INTEGER) AS cancel_rate
FROM (SELECT *, unnest(if(len(pieces) > 0, pieces, ['none'])) AS phenomenon FROM split)
GROUP BY ALL
