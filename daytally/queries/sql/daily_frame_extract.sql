WITH days AS (
    SELECT user_id, log_date FROM daily_records
    UNION
    SELECT user_id, log_date FROM time_blocks
)
SELECT * EXCLUDE (block_count, records_logged) FROM @_measures_of_days
