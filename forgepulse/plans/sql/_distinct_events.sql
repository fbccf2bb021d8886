-- json_valid tolerates trailing commas, NaN and Infinity, so those are sought outside strings.
SELECT DISTINCT
    *,
    make_timestamp(epoch_us(created_at)) AS utc_time,
    json_valid(payload) AND NOT regexp_matches(
        regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
    ) AS has_json
FROM repo_events
