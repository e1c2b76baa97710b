SELECT user_id, status,
    count(log_date) AS rows_stored,
    line_count - count(log_date) AS rows_quarantined,
    min(log_date) AS first_date,
    max(log_date) AS last_date
FROM @dataset_validate LEFT JOIN @dataset_import_clean USING (user_id)
GROUP BY user_id, status, line_count
