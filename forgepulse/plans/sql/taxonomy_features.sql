WITH taxonomy(language_group, names) AS (VALUES
    ('compiled', ['C', 'C++', 'C#', 'Rust', 'Go', 'Java', 'Kotlin', 'Swift']),
    ('interpreted', ['Python', 'JavaScript', 'TypeScript', 'Ruby', 'PHP']),
    ('script', ['Shell', 'PowerShell']),
    ('infra', ['Shell', 'Dockerfile', 'HCL', 'Nix']),
    ('markup', ['HTML', 'CSS', 'SCSS', 'XSLT']),
    ('build', ['Meson', 'Makefile', 'CMake']),
    ('other', [])
), grouped AS (
    SELECT repo_id, coalesce(language_group, 'other') AS language_group,
        count(*) AS n, sum(bytes) AS bytes
    FROM repo_languages LEFT JOIN taxonomy ON list_contains(names, language)
    GROUP BY ALL
), totals AS (
    SELECT repo_id,
        (SELECT sum(bytes) FROM repo_languages AS own WHERE own.repo_id = repos.repo_id) AS total,
        repo_id NOT IN (SELECT repo_id FROM endpoint_failures WHERE endpoint = 'languages') AS known
    FROM repos
)
SELECT
    repo_id, language_group,
    CASE WHEN known THEN coalesce(n, 0) END AS num_languages,
    CASE WHEN known THEN coalesce(bytes, 0) / nullif(total, 0) END AS ratio
FROM totals CROSS JOIN taxonomy LEFT JOIN grouped USING (repo_id, language_group)
