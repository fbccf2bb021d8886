SELECT feature, value, label
FROM (
    SELECT
        archived AS label,
        COLUMNS(* EXCLUDE (repo_id, created_at, updated_at, pushed_at, dominant_event_type))::DOUBLE
    FROM $repo_feature_table
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (label))))
