WITH checked AS (
    SELECT 'repo_contributors' AS table_name, repo_id, count(*) AS copies,
        contributions IS NULL AS incomplete
    FROM repo_contributors GROUP BY repo_id, contributor_id, login, type, contributions
    UNION ALL
    SELECT 'repo_languages', repo_id, count(*), bytes IS NULL
    FROM repo_languages GROUP BY repo_id, language, bytes
    UNION ALL
    SELECT 'repo_tags', repo_id, count(*), name IS NULL
    FROM repo_tags GROUP BY repo_id, pos, name, commit_sha
    UNION ALL
    SELECT 'repo_events', repo_id, count(*), type IS NULL OR created_at IS NULL
    FROM repo_events GROUP BY event_id, repo_id, type, created_at
    UNION ALL
    SELECT 'repo_deployments', repo_id, count(*), ref IS NULL OR created_at IS NULL
    FROM repo_deployments GROUP BY deployment_id, repo_id, ref, created_at
)
SELECT
    table_name,
    sum(copies)::BIGINT AS num_rows,
    sum(copies - 1)::BIGINT AS num_repeated,
    count(*) FILTER (full_name IS NULL) AS num_orphans,
    count(full_name) FILTER (incomplete) AS num_incomplete,
    count(full_name) FILTER (NOT incomplete) AS num_valid
FROM checked LEFT JOIN repos USING (repo_id)
GROUP BY table_name
