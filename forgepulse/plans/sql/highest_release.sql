WITH stable AS (
    SELECT repo_id, name, pos, major, minor, try_cast(split_part(name, '.', 3) AS BIGINT) AS patch
    FROM $classify_tags WHERE is_stable
)
SELECT *, pos = min(pos) OVER (PARTITION BY repo_id) AS is_listed_first
FROM stable
WHERE major IS NOT NULL AND minor IS NOT NULL AND patch IS NOT NULL
QUALIFY
    row_number() OVER (PARTITION BY repo_id ORDER BY major DESC, minor DESC, patch DESC, pos) = 1
