WITH ranked AS (
    SELECT
        repo_id,
        coalesce(contributions, 0) AS x,
        row_number() OVER (PARTITION BY repo_id ORDER BY coalesce(contributions, 0) DESC) AS place
    FROM repo_contributors
)
SELECT
    repo_id,
    count(x) AS num_contributors,
    coalesce(sum(x), 0)::BIGINT AS total_contributions,
    max(x) / nullif(sum(x), 0) AS top1_contribution_share,
    sum(x) FILTER (place <= 5) / nullif(sum(x), 0) AS top5_contribution_share,
    ((count(x) + 1) * sum(x) - 2 * sum(place * x)) / nullif(count(x) * sum(x), 0)
        AS contribution_gini,
    median(x::DOUBLE) AS median_contributions
FROM repos LEFT JOIN ranked USING (repo_id)
GROUP BY repo_id
