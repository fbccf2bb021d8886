WITH months AS (
    SELECT DISTINCT repo_id, actor_id, date_trunc('month', utc_time)::DATE AS month_start
    FROM $_distinct_events
    WHERE actor_id IS NOT NULL AND created_at IS NOT NULL
        AND type NOT IN ('WatchEvent', 'ForkEvent')
        AND NOT ends_with(coalesce(actor_login, ''), '[bot]')
),
judged AS (
    SELECT
        repo_id, month_start,
        month_start = min(month_start) OVER account AS is_new,
        list_contains(list(month_start) OVER account, (month_start - INTERVAL 1 MONTH)::DATE)
            AS is_retained
    FROM months
    WINDOW account AS (PARTITION BY repo_id, actor_id)
)
SELECT
    repo_id, month_start,
    count(*) AS num_active,
    count(*) FILTER (is_new) AS num_new,
    count(*) FILTER (is_retained) AS num_retained,
    count(*) FILTER (NOT is_new AND NOT is_retained) AS num_returned
FROM judged
GROUP BY ALL
