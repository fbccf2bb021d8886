SELECT
    feature,
    count(value) AS num_filled,
    count(*) - count(value) AS num_missing,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value
FROM $_feature_values
GROUP BY feature
