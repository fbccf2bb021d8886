WITH used AS (
    SELECT
        language, bytes,
        bytes / sum(bytes) OVER (PARTITION BY repo_id) AS repo_share,
        row_number() OVER (PARTITION BY repo_id ORDER BY bytes DESC, language) AS place
    FROM repo_languages WHERE bytes > 0
)
SELECT
    language,
    count(*) AS num_repos,
    count(*) FILTER (place = 1) AS num_primary,
    sum(bytes)::BIGINT AS total_bytes,
    sum(bytes) / (SELECT sum(bytes) FROM used) AS byte_share,
    avg(repo_share) AS mean_repo_share
FROM used
GROUP BY language
