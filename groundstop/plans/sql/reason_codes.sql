-- What each cancellation code stands for.
SELECT *
FROM (VALUES ('A', 'carrier'), ('B', 'weather'), ('C', 'nas'), ('D', 'security'))
    AS codes (cancellation_code, stated_reason)
