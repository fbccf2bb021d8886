SELECT
    repo_id, language, bytes,
    CASE
        WHEN language IN ('Python', 'C', 'Java') THEN 'main'
        WHEN language IN ('Shell', 'Dockerfile') THEN 'infra'
        WHEN language IN ('HTML', 'CSS') THEN 'markup'
        WHEN language = 'Meson' THEN 'build'
        ELSE 'other'
    END AS role,
    CASE
        WHEN language IN ('C', 'C++', 'Rust', 'Go', 'Java', 'Swift') THEN 'compiled'
        WHEN language IN ('Python', 'JavaScript', 'Ruby', 'PHP') THEN 'interpreted'
        WHEN language = 'Shell' THEN 'script'
        WHEN language IN ('HTML', 'CSS', 'XSLT') THEN 'markup'
        WHEN language IN ('Meson', 'Makefile') THEN 'build'
        ELSE 'other'
    END AS kind
FROM repo_languages
