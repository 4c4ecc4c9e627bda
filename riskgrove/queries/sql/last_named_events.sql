-- Each run's last event of every kind and name.
-- uses: ordered_events
FROM ordered_events WHERE name IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY run_id, kind, name)
