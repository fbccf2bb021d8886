-- The area under the curve follows from the rank sum of the archived class (Mann-Whitney U).
WITH ranked AS (
    SELECT
        feature, value, label,
        rank() OVER (PARTITION BY feature, label IS NULL ORDER BY round(value, 9) NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, label IS NULL, round(value, 9)) - 1) / 2
            AS place
    FROM $_feature_values WHERE feature <> 'archived'
)
SELECT
    feature,
    count(value) FILTER (label) AS num_archived,
    count(value) FILTER (NOT label) AS num_active,
    avg(value) FILTER (label) AS mean_archived,
    avg(value) FILTER (NOT label) AS mean_active,
    (sum(place) FILTER (label AND value IS NOT NULL) - num_archived * (num_archived + 1) / 2)
        / nullif(num_archived * num_active, 0) AS auc
FROM ranked
GROUP BY feature
