SELECT user_id, measure_name,
    count(cleaned) AS value_count,
    count(*) - count(cleaned) AS missing_count,
    avg(cleaned) AS mean_value,
    stddev_samp(cleaned) AS std_value,
    min(cleaned) AS min_value,
    max(cleaned) AS max_value,
    min(log_date) AS first_date,
    max(log_date) AS last_date
FROM @_accepted_cells
GROUP BY ALL
