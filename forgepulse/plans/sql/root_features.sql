SELECT
    repo_id, created_at, updated_at, pushed_at,
    size, stargazers_count, forks_count, subscribers_count, open_issues_count, network_count,
    fork, has_issues, has_projects, has_downloads, has_wiki, has_pages, has_discussions,
    archived, disabled, allow_forking, has_pull_requests,
    ($_as_of_micros - epoch_us(created_at)) // 86400000000 AS repo_age_days,
    ($_as_of_micros - epoch_us(updated_at)) // 86400000000 AS days_since_update,
    ($_as_of_micros - epoch_us(pushed_at)) // 86400000000 AS days_since_push
FROM repos
