WITH sizes AS (
    SELECT
        repo_id, role, kind,
        coalesce(bytes, 0) AS b,
        coalesce(bytes, 0) / nullif(sum(bytes) OVER (PARTITION BY repo_id), 0) AS share,
        row_number() OVER (PARTITION BY repo_id ORDER BY bytes DESC NULLS LAST) AS place
    FROM $classify_languages
)
SELECT
    repo_id,
    max(b) / nullif(sum(b), 0) AS primary_language_ratio,
    sum(b) FILTER (place <= 2) / nullif(sum(b), 0) AS top2_ratio,
    sum(b) FILTER (place <= 3) / nullif(sum(b), 0) AS top3_ratio,
    0 - sum(share * ln(nullif(share, 0))) AS entropy,
    sum(if(share < 0.05, b, 0)) / nullif(sum(b), 0) AS minor_lang_ratio,
    sum(if(role = 'infra', b, 0)) / nullif(sum(b), 0) AS infra_ratio,
    sum(if(kind = 'markup', b, 0)) / nullif(sum(b), 0) AS markup_ratio,
    count(b) = 1 AS is_monolingual,
    sum(if(kind = 'compiled', b, 0)) / nullif(sum(b), 0) AS compiled_ratio
FROM repos LEFT JOIN sizes USING (repo_id)
GROUP BY repo_id
