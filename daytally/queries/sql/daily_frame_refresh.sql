WITH old_habits AS (SELECT * FROM habits WHERE created_at < @today - 6),
old_blocks AS (SELECT * FROM time_blocks WHERE created_at < @today - 6),
old_marks AS (SELECT * FROM habit_records WHERE updated_at < @today - 6),
old_records AS (SELECT * FROM daily_records WHERE updated_at < @today - 6),
earlier AS (
    WITH habits AS (FROM old_habits),
    time_blocks AS (FROM old_blocks),
    habit_records AS (FROM old_marks),
    daily_records AS (FROM old_records)
    SELECT * FROM @daily_frame_extract
),
changed AS (SELECT * FROM @daily_frame_extract EXCEPT SELECT * FROM earlier)
SELECT user_id, log_date,
    CASE WHEN earlier.user_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind,
    changed.* EXCLUDE (user_id, log_date)
FROM changed LEFT JOIN earlier USING (user_id, log_date)
