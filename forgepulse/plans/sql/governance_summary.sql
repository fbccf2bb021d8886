SELECT
    coalesce(kind, '(all)') AS owner_type,
    coalesce(terms, '(all)') AS license_key,
    count(*) AS num_repos,
    avg(archived::DOUBLE) AS archived_ratio,
    avg(has_issues::DOUBLE) AS has_issues_ratio,
    avg(has_discussions::DOUBLE) AS has_discussions_ratio,
    median(stargazers_count::DOUBLE) AS median_stars
FROM (
    SELECT *, coalesce(owner.type, '(none)') AS kind, coalesce(license.key, '(none)') AS terms
    FROM repos
)
GROUP BY CUBE (kind, terms)
