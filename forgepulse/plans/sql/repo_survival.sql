WITH lives AS (
    SELECT
        unnest(['all', 'owner:' || coalesce(owner.type, '(none)')]) AS cohort,
        (epoch_us(pushed_at) - epoch_us(created_at)) // 86400000000 AS lifetime_days,
        coalesce(archived, false)
            OR ($_as_of_micros - epoch_us(pushed_at)) // 86400000000 >= 365 AS has_ended
    FROM repos WHERE pushed_at >= created_at
), days AS (
    SELECT
        cohort, lifetime_days,
        (SELECT count(*) FROM lives AS other
         WHERE other.cohort = lives.cohort AND other.lifetime_days >= lives.lifetime_days) AS n,
        count(*) FILTER (has_ended) AS d,
        count(*) FILTER (NOT has_ended) AS num_alive
    FROM lives GROUP BY cohort, lifetime_days
)
SELECT
    cohort, lifetime_days, n AS num_at_risk, d AS num_ended, num_alive,
    product(1 - d / n) OVER so_far AS survival,
    CASE WHEN d < n THEN survival * sqrt(sum(d / nullif(n * (n - d), 0)) OVER so_far) END
        AS std_error
FROM days
WINDOW so_far AS (PARTITION BY cohort ORDER BY lifetime_days)
