-- The distinct events, numbered in the order in which they count.
SELECT *, row_number() OVER (ORDER BY logged_at, event_id) AS seq
FROM (SELECT DISTINCT * FROM run_events)
