SELECT DISTINCT
    d.deployment_id, p.event_id, p.repo_id,
    (epoch_us(d.created_at) - epoch_us(p.created_at)) // 1000000 AS lead_seconds
FROM $_parsed_events p
JOIN repo_deployments d ON d.repo_id = p.repo_id AND d.sha = (p.body ->> '$.head')
WHERE p.type = 'PushEvent' AND json_type(p.body, '$.head') = 'VARCHAR'
    AND epoch_us(d.created_at) - epoch_us(p.created_at) BETWEEN 0 AND 86400000000
