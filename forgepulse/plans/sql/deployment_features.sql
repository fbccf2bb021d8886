WITH subjects AS (SELECT repo_id, DATE '2026-04-01' AS as_of FROM repos),
seen_deployments AS (SELECT * FROM repo_deployments JOIN subjects USING (repo_id))
SELECT * EXCLUDE (as_of) FROM $_deployment_family
