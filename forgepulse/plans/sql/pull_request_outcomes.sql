WITH steps AS (
    SELECT *, body ->> '$.number' AS number, body ->> '$.action' AS action FROM $_parsed_events
    WHERE type = 'PullRequestEvent' AND json_type(body, '$.number') IN ('BIGINT', 'UBIGINT')
        AND action IN ('opened', 'closed', 'reopened')
),
requests AS (
    SELECT
        repo_id,
        CASE
            WHEN action <> 'closed' THEN 'open'
            WHEN (body -> '$.pull_request.merged')::VARCHAR = 'true' THEN 'merged'
            ELSE 'rejected'
        END AS state,
        (epoch_us(created_at) - min(epoch_us(created_at)) FILTER (action = 'opened') OVER request)
            / 3.6e9 AS hours
    FROM steps
    WINDOW request AS (PARTITION BY repo_id, number)
    QUALIFY row_number() OVER (request ORDER BY created_at DESC, event_id DESC) = 1
)
SELECT
    repo_id,
    count(*) FILTER (state = 'merged') AS num_merged,
    count(*) FILTER (state = 'rejected') AS num_rejected,
    count(*) FILTER (state = 'open') AS num_open,
    num_merged / nullif(num_merged + num_rejected, 0) AS merge_ratio,
    median(hours) FILTER (state = 'merged') AS median_merge_hours
FROM requests
WHERE hours IS NOT NULL
GROUP BY repo_id
