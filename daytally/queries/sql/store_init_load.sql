WITH loaded_habits AS (SELECT habit_id FROM habits JOIN app_users USING (user_id)),
loaded_days AS (SELECT daily_record_id FROM daily_records JOIN app_users USING (user_id)),
counted (table_name, rows_in, rows_loaded) AS (
    SELECT 'app_users', count(*), count(*) FROM app_users
    UNION ALL
    SELECT 'habits', count(*), count(user_name) FROM habits LEFT JOIN app_users USING (user_id)
    UNION ALL
    SELECT 'time_blocks', count(*), count(user_name)
    FROM time_blocks LEFT JOIN app_users USING (user_id)
    UNION ALL
    SELECT 'daily_records', count(*), count(user_name)
    FROM daily_records LEFT JOIN app_users USING (user_id)
    UNION ALL
    SELECT 'habit_records', count(*), count(p.habit_id)
    FROM habit_records LEFT JOIN loaded_habits p USING (habit_id)
    UNION ALL
    SELECT 'day_photos', count(*), count(p.daily_record_id)
    FROM day_photos LEFT JOIN loaded_days p USING (daily_record_id)
)
SELECT *, rows_in - rows_loaded AS rows_quarantined FROM counted
