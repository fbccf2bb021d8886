WITH subjects AS (SELECT DISTINCT repo_id, DATE '2026-04-01' AS as_of FROM repo_events),
seen_events AS (SELECT * FROM repo_events JOIN subjects USING (repo_id))
SELECT * EXCLUDE (as_of) FROM $_event_family
