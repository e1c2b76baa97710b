WITH scored AS (
    SELECT user_id, productivity_score, 'logged' AS source FROM daily_records
    UNION ALL SELECT user_id, productivity_score, 'file' FROM @dataset_import_clean
    UNION ALL SELECT user_id, productivity_score, 'combined' FROM @dataset_combine_sources
)
SELECT user_id,
    count(*) FILTER (source = 'logged') AS logged_days,
    count(*) FILTER (source = 'file') AS file_days,
    count(*) FILTER (source = 'combined') AS combined_days,
    logged_days >= 60 AS logged_ready,
    file_days >= 30 AS file_ready,
    combined_days >= 30 AS combined_ready
FROM app_users
LEFT JOIN (SELECT * FROM scored WHERE productivity_score BETWEEN 0 AND 100) USING (user_id)
GROUP BY user_id
