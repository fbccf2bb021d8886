WITH judged AS (
    SELECT
        repo_id, is_prerelease,
        is_prerelease IS NOT NULL AS tagged,
        coalesce(regexp_matches(ref, 'v\d+\.\d+\.\d'), false) AS version_like
    FROM (SELECT DISTINCT * FROM repo_deployments)
    LEFT JOIN (SELECT DISTINCT repo_id, name AS ref, is_prerelease FROM $classify_tags)
        USING (repo_id, ref)
)
SELECT
    repo_id,
    count(*) AS num_deployments,
    count(*) FILTER (tagged) AS num_tagged,
    count(*) FILTER (version_like) AS num_version_like,
    count(*) FILTER (version_like AND NOT tagged) AS num_false_hits,
    count(*) FILTER (tagged AND NOT version_like) AS num_missed,
    count(*) FILTER (is_prerelease) AS num_prerelease
FROM judged
GROUP BY repo_id
