SELECT
    repo_id,
    utc_time::DATE AS event_date,
    type,
    count(*) AS num_events,
    min(created_at) AS first_at,
    max(created_at) AS last_at
FROM $_distinct_events
WHERE created_at IS NOT NULL AND type IS NOT NULL
GROUP BY ALL
