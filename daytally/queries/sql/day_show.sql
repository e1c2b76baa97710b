WITH days AS (
    SELECT user_id, log_date FROM daily_records
    UNION SELECT user_id, log_date FROM time_blocks
    UNION SELECT user_id, log_date FROM habit_records JOIN habits USING (habit_id)
),
albums AS (
    SELECT daily_record_id,
        list(struct_pack(photo_id, file_path, caption) ORDER BY photo_id) AS photos
    FROM day_photos
    GROUP BY ALL
)
SELECT user_id, log_date, daily_record_id,
    r.sleep_hours, r.energy_level, r.mood_score, r.exercise_minutes, r.interruptions,
    r.productivity_score, journal,
    coalesce(photos, []) AS photos,
    block_count, planned_task_hours, completed_task_hours,
    habits_planned::BIGINT AS habits_planned,
    habits_completed::BIGINT AS habits_completed
FROM @_measures_of_days
LEFT JOIN daily_records r USING (user_id, log_date)
LEFT JOIN albums USING (daily_record_id)
