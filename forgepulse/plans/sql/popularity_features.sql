SELECT
    repo_id, stargazers_count, subscribers_count,
    subscribers_count / nullif(stargazers_count, 0) AS subscribers_to_stars_ratio
FROM repos
