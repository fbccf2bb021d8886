SELECT
    repo_id,
    count(pos) AS num_tags,
    avg(is_stable::DOUBLE) AS stable_tag_ratio,
    avg(is_prerelease::DOUBLE) AS prerelease_tag_ratio,
    coalesce(arg_min(is_stable, pos), false) AS latest_tag_is_stable,
    coalesce(arg_min(is_prerelease, pos), false) AS latest_tag_is_prerelease,
    avg(is_semver::DOUBLE) AS semver_tag_ratio,
    count(DISTINCT major) AS num_major_versions,
    count(DISTINCT major || '.' || minor) AS num_minor_versions
FROM repos LEFT JOIN $classify_tags USING (repo_id)
GROUP BY repo_id
