WITH owned AS (SELECT *, owner.login AS owner_login FROM repos WHERE owner.login IS NOT NULL),
accounts AS (
    SELECT owner_login, count(DISTINCT contributor_id) AS num_accounts
    FROM owned LEFT JOIN repo_contributors USING (repo_id) GROUP BY ALL
),
activity AS (
    SELECT owner_login, count(DISTINCT event_id) AS num_events
    FROM owned LEFT JOIN repo_events USING (repo_id) GROUP BY ALL
)
SELECT
    owner_login,
    count(*) AS num_repos,
    count(*) FILTER (archived) AS num_archived,
    sum(coalesce(stargazers_count, 0))::BIGINT AS total_stars,
    first(repo_id ORDER BY coalesce(stargazers_count, 0) DESC, repo_id) AS top_repo_id,
    max(pushed_at) AS last_pushed_at,
    num_accounts,
    num_events
FROM owned JOIN accounts USING (owner_login) JOIN activity USING (owner_login)
GROUP BY ALL
