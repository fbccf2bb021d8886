-- Expects `subjects` (repo_id, as_of) and `seen_events` (repo_id, as_of, type, created_at).
WITH totals AS (
    SELECT
        repo_id, as_of,
        count(*) AS total,
        (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 AS span
    FROM seen_events GROUP BY ALL
),
types AS (
    SELECT repo_id, as_of, type, count(*) AS n FROM seen_events WHERE type IS NOT NULL GROUP BY ALL
)
SELECT
    repo_id, as_of,
    coalesce(total, 0) AS num_events,
    count(type) AS num_unique_event_types,
    sum(if(type = 'IssuesEvent', n, 0)) / total AS IssuesEvent_ratio,
    sum(if(type = 'IssueCommentEvent', n, 0)) / total AS IssueCommentEvent_ratio,
    sum(if(type = 'PullRequestEvent', n, 0)) / total AS PullRequestEvent_ratio,
    sum(if(type = 'PushEvent', n, 0)) / total AS PushEvent_ratio,
    sum(if(type = 'WatchEvent', n, 0)) / total AS WatchEvent_ratio,
    sum(if(type = 'ForkEvent', n, 0)) / total AS ForkEvent_ratio,
    first(type ORDER BY n DESC, type) AS dominant_event_type,
    max(n) / total AS dominant_event_ratio,
    0 - sum(n / total * ln(n / total)) AS event_type_entropy,
    max(if(type = 'IssuesEvent', 1, 0)) AS has_IssuesEvent,
    max(if(type = 'PullRequestEvent', 1, 0)) AS has_PullRequestEvent,
    max(if(type = 'IssueCommentEvent', 1, 0)) AS has_IssueCommentEvent,
    span / total AS recent_event_density,
    total / nullif(span / 86400, 0) AS events_per_day
FROM subjects LEFT JOIN totals USING (repo_id, as_of) LEFT JOIN types USING (repo_id, as_of)
GROUP BY repo_id, as_of, total, span
