WITH measured AS (
    SELECT *
    FROM (
        SELECT repo_id, as_of, COLUMNS(* EXCLUDE (repo_id, as_of, dominant_event_type))::DOUBLE
        FROM $feature_backfill
    ) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (repo_id, as_of))))
)
SELECT
    b.feature, b.as_of,
    count(*) AS num_repos,
    count(*) FILTER (abs(b.value - a.value) > 1e-9) AS num_changed,
    avg(a.value) AS mean_before,
    avg(b.value) AS mean_after,
    avg(abs(b.value - a.value)) AS mean_absolute_change,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM measured a JOIN measured b
    ON a.repo_id = b.repo_id AND a.feature = b.feature AND a.as_of + INTERVAL 1 MONTH = b.as_of
GROUP BY ALL
