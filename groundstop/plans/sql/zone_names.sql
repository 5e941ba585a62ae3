-- The IANA zone names, without the three-letter and SystemV aliases that ICU adds.
SELECT name
FROM pg_timezone_names()
WHERE name NOT LIKE 'SystemV/%'
    AND (len(name) != 3 OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MST', 'UTC', 'WET'))
