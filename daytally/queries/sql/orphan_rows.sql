SELECT 'habits' AS table_name, habit_id AS row_id, 'app_users' AS parent_table, user_id AS parent_id
FROM habits ANTI JOIN app_users USING (user_id)
UNION ALL
SELECT 'time_blocks', block_id, 'app_users', user_id
FROM time_blocks ANTI JOIN app_users USING (user_id)
UNION ALL
SELECT 'daily_records', daily_record_id, 'app_users', user_id
FROM daily_records ANTI JOIN app_users USING (user_id)
UNION ALL
SELECT 'habit_records', habit_record_id, 'habits', habit_id
FROM habit_records ANTI JOIN habits USING (habit_id)
UNION ALL
SELECT 'day_photos', photo_id, 'daily_records', daily_record_id
FROM day_photos ANTI JOIN daily_records USING (daily_record_id)
