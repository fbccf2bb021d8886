SELECT
    repo_id,
    (row_number() OVER (ORDER BY stargazers_count DESC, repo_id))::INTEGER AS place,
    stargazers_count, days_since_push, open_issues_count, top1_contribution_share,
    latest_tag_is_stable, num_events
FROM $repo_feature_table
WHERE NOT archived AND days_since_push >= 365 AND stargazers_count IS NOT NULL
QUALIFY place <= 100
