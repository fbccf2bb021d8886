-- Expects `subjects` (repo_id, as_of) and `seen_deployments`, the table's rows with an as_of.
SELECT
    repo_id, as_of,
    count(deployment_id) AS num_deployments,
    (count(deployment_id) > 0)::INTEGER AS has_deployments,
    count(DISTINCT ref) AS num_unique_refs,
    count(*) FILTER (regexp_matches(ref, 'v\d+\.\d+\.\d')) / nullif(count(deployment_id), 0)
        AS tag_based_deployment_ratio,
    (epoch_us(as_of::TIMESTAMP) - epoch_us(max(created_at))) // 86400000000
        AS deployment_recency_days
FROM subjects LEFT JOIN seen_deployments USING (repo_id, as_of)
GROUP BY repo_id, as_of
