WITH months AS (
    SELECT
        repo_id, created_at,
        unnest(generate_series(DATE '2025-11-01', DATE '2026-04-01', INTERVAL 1 MONTH))::DATE
            AS as_of
    FROM repos
),
subjects AS (
    SELECT repo_id, as_of FROM months
    WHERE created_at IS NULL OR epoch_us(created_at) < epoch_us(as_of::TIMESTAMP)
),
seen_events AS (
    SELECT repo_id, as_of, type, created_at FROM repo_events JOIN subjects USING (repo_id)
    WHERE epoch_us(received_at) < epoch_us(as_of::TIMESTAMP)
),
seen_deployments AS (
    SELECT * FROM repo_deployments JOIN subjects USING (repo_id)
    WHERE epoch_us(received_at) < epoch_us(as_of::TIMESTAMP)
)
SELECT * FROM $_event_family JOIN $_deployment_family USING (repo_id, as_of)
