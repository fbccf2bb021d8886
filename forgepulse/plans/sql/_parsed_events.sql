SELECT *, if(has_json, payload, NULL)::JSON AS body
FROM $_distinct_events
WHERE created_at IS NOT NULL
