SELECT
    event_id, repo_id, type, created_at,
    utc_time::DATE AS event_date,
    CASE
        WHEN type IS NULL THEN 'no_type'
        WHEN created_at IS NULL THEN 'no_time'
        WHEN has_json IS NOT TRUE THEN 'bad_payload'
        ELSE 'stored'
    END AS status
FROM $_distinct_events
