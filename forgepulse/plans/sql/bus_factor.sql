WITH people AS (
    SELECT repo_id, contributor_id, max(contributions) AS commits FROM repo_contributors
    WHERE type = 'User' AND contributor_id IS NOT NULL AND contributions > 0 GROUP BY ALL
),
running AS (
    SELECT
        repo_id, commits,
        sum(commits) OVER (PARTITION BY repo_id) AS total,
        sum(commits) OVER (PARTITION BY repo_id ORDER BY commits DESC, contributor_id) - commits
            AS covered
    FROM people
)
SELECT
    repo_id,
    count(*) AS num_people,
    sum(commits)::BIGINT AS people_contributions,
    count(*) FILTER (2 * covered < total) AS bus_factor,
    count(*) FILTER (5 * covered < 4 * total) AS core_size
FROM running
GROUP BY repo_id
