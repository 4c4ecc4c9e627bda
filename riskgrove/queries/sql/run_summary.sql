-- One row per run, from its first start and its last end.
-- uses: ordered_events
SELECT run_id,
       first(experiment ORDER BY seq) FILTER (kind = 'start') AS experiment,
       first(name ORDER BY seq) FILTER (kind = 'start') AS job,
       min(logged_at) FILTER (kind = 'start') AS started_at,
       max(logged_at) FILTER (kind = 'end') AS ended_at,
       if(ended_at IS NULL, 'RUNNING', last(text_value ORDER BY seq) FILTER (kind = 'end'))
           AS status,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       count(*) AS event_count
FROM ordered_events GROUP BY run_id
