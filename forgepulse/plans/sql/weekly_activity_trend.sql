WITH active AS (
    SELECT
        repo_id,
        date_trunc('week', utc_time)::DATE AS week_start,
        count(*) AS n,
        count(DISTINCT actor_id) AS accounts
    FROM $_distinct_events WHERE utc_time < TIMESTAMP '2026-04-01' GROUP BY ALL
),
calendar AS (
    SELECT
        repo_id,
        unnest(generate_series(min(week_start), DATE '2026-03-30', INTERVAL 7 DAY))::DATE
            AS week_start
    FROM active GROUP BY repo_id
)
SELECT
    repo_id, week_start,
    coalesce(n, 0) AS num_events,
    coalesce(accounts, 0) AS num_accounts,
    avg(coalesce(n, 0)) OVER (history ROWS 3 PRECEDING) AS moving_average,
    ((week_start - max(if(n > 0, week_start, NULL)) OVER history) // 7)::INTEGER AS silent_weeks
FROM calendar LEFT JOIN active USING (repo_id, week_start)
WINDOW history AS (PARTITION BY repo_id ORDER BY week_start)
