WITH failed AS (SELECT repo_id, list(endpoint) AS endpoints FROM endpoint_failures GROUP BY ALL),
root AS (
    SELECT * REPLACE (coalesce(endpoints, []) AS endpoints)
    FROM $root_features LEFT JOIN failed USING (repo_id)
)
SELECT
    root.* EXCLUDE (endpoints),
    c.* EXCLUDE (repo_id),
    l.* EXCLUDE (repo_id),
    t.* EXCLUDE (repo_id),
    e.* EXCLUDE (repo_id),
    d.* EXCLUDE (repo_id),
    subscribers_count / nullif(stargazers_count, 0) AS subscribers_to_stars_ratio
FROM root
LEFT JOIN $contributor_features c ON c.repo_id = root.repo_id AND 'contributors' NOT IN endpoints
LEFT JOIN $language_features l ON l.repo_id = root.repo_id AND 'languages' NOT IN endpoints
LEFT JOIN $tag_features t ON t.repo_id = root.repo_id AND 'tags' NOT IN endpoints
LEFT JOIN $event_features e ON e.repo_id = root.repo_id AND 'events' NOT IN endpoints
LEFT JOIN $deployment_features d ON d.repo_id = root.repo_id AND 'deployments' NOT IN endpoints
