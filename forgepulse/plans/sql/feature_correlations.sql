WITH complete AS (
    SELECT repo_id, COLUMNS(* EXCLUDE (repo_id))::DOUBLE
    FROM (
        SELECT
            repo_id, stargazers_count, forks_count, open_issues_count, days_since_push,
            num_contributors, top1_contribution_share, primary_language_ratio, num_tags,
            num_events, dominant_event_ratio, num_deployments
        FROM $repo_feature_table
    )
    WHERE COLUMNS(*) IS NOT NULL
),
ranked AS (
    SELECT
        repo_id, feature,
        rank() OVER (PARTITION BY feature ORDER BY value)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS place
    FROM complete UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (repo_id))))
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(*) AS num_repos,
    nullif(corr(a.place, b.place), 'NaN'::DOUBLE) AS spearman
FROM ranked a JOIN ranked b ON a.repo_id = b.repo_id AND a.feature < b.feature
GROUP BY ALL
