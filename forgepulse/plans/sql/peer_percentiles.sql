WITH main_language AS (
    SELECT repo_id, first(language ORDER BY bytes DESC, language) AS language
    FROM repo_languages WHERE bytes > 0 GROUP BY repo_id
),
peers AS (
    SELECT *, coalesce(language, '(none)') AS peer_group
    FROM $repo_feature_table LEFT JOIN main_language USING (repo_id)
)
SELECT
    repo_id, peer_group,
    if(stargazers_count IS NULL, NULL, cume_dist() OVER (
        PARTITION BY peer_group, stargazers_count IS NULL ORDER BY stargazers_count
    )) AS stars_percentile,
    if(num_contributors IS NULL, NULL, cume_dist() OVER (
        PARTITION BY peer_group, num_contributors IS NULL ORDER BY num_contributors
    )) AS contributors_percentile,
    if(num_events IS NULL, NULL, cume_dist() OVER (
        PARTITION BY peer_group, num_events IS NULL ORDER BY num_events
    )) AS events_percentile,
    if(days_since_push IS NULL, NULL, cume_dist() OVER (
        PARTITION BY peer_group, days_since_push IS NULL ORDER BY days_since_push
    )) AS staleness_percentile
FROM peers
