WITH timed AS (
    SELECT DISTINCT * REPLACE (coalesce(environment, '(none)') AS environment)
    FROM repo_deployments WHERE created_at IS NOT NULL
),
spaced AS (
    SELECT *, (epoch_us(created_at) - lag(epoch_us(created_at)) OVER history) / 3.6e9 AS gap
    FROM timed
    WINDOW history AS (PARTITION BY repo_id, environment ORDER BY created_at, deployment_id)
)
SELECT
    repo_id, environment,
    count(*) AS num_deployments,
    max(created_at) AS last_deployed_at,
    last(ref ORDER BY created_at, deployment_id) AS last_ref,
    median(gap) AS median_gap_hours,
    max(gap) AS max_gap_hours
FROM spaced
GROUP BY ALL
