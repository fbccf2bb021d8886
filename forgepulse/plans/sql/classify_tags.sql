SELECT
    repo_id, pos, name,
    coalesce(regexp_full_match(name, 'v?\d+\.\d+\.\d+'), false) AS is_stable,
    coalesce(regexp_matches(name, '(^|[^a-zA-Z])(?i:dev|rc|alpha|beta)([^a-zA-Z]|$)'), false)
        AS is_prerelease,
    coalesce(regexp_matches(name, '^v?\d+\.\d+\.\d'), false) AS is_semver,
    try_cast(regexp_extract(name, '^v?(\d+)\.\d+\.\d', 1) AS BIGINT) AS major,
    try_cast(regexp_extract(name, '^v?\d+\.(\d+)\.\d', 1) AS BIGINT) AS minor
FROM repo_tags
