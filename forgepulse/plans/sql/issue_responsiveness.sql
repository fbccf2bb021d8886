WITH steps AS (
    SELECT *, body ->> '$.issue.number' AS number FROM $_parsed_events
    WHERE json_type(body, '$.issue.number') IN ('BIGINT', 'UBIGINT')
),
openings AS (
    SELECT * FROM steps WHERE type = 'IssuesEvent' AND (body ->> '$.action') = 'opened'
    QUALIFY row_number() OVER (PARTITION BY repo_id, number ORDER BY created_at, event_id) = 1
),
issues AS (
    SELECT o.repo_id, min(epoch_us(c.created_at) - epoch_us(o.created_at)) / 3.6e9 AS hours
    FROM openings o LEFT JOIN steps c
        ON c.repo_id = o.repo_id AND c.number = o.number AND c.type = 'IssueCommentEvent'
        AND c.created_at >= o.created_at
        AND c.actor_id IS NOT NULL AND c.actor_id IS DISTINCT FROM o.actor_id
        AND NOT ends_with(coalesce(c.actor_login, ''), '[bot]')
    GROUP BY o.repo_id, o.number
)
SELECT
    repo_id,
    count(*) AS num_issues,
    count(hours) AS num_answered,
    median(hours) AS median_response_hours
FROM issues
GROUP BY repo_id
