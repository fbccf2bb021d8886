WITH people AS (
    SELECT repo_id, contributor_id, count(*) OVER (PARTITION BY repo_id) AS size
    FROM (
        SELECT DISTINCT repo_id, contributor_id FROM repo_contributors
        WHERE type = 'User' AND contributor_id IS NOT NULL
    )
    QUALIFY size >= 3
)
SELECT
    a.repo_id AS repo_a,
    b.repo_id AS repo_b,
    count(*) AS num_shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM people a JOIN people b ON a.contributor_id = b.contributor_id AND a.repo_id < b.repo_id
GROUP BY a.repo_id, b.repo_id, a.size, b.size
HAVING 2 * count(*) >= a.size + b.size - count(*)
