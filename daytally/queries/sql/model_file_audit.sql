WITH wanted AS (
    SELECT user_id, unnest(['planning', 'retrospective']) AS model_mode FROM app_users
),
saved AS (
    SELECT user_id, model_mode, count(*) FILTER (updated_at > saved_at) AS changed_records
    FROM model_files LEFT JOIN daily_records USING (user_id)
    GROUP BY ALL
)
SELECT user_id, model_mode,
    CASE
        WHEN changed_records IS NULL THEN 'absent'
        WHEN doc IS NULL THEN 'unreadable'
        WHEN (doc ->> 'mode') IS DISTINCT FROM model_mode THEN 'wrong_mode'
        WHEN (doc ->> 'split_date') IS NULL OR (doc ->> 'source') IS NULL THEN 'incomplete'
        WHEN (doc -> 'features') IS DISTINCT FROM to_json([
            'sleep_hours', 'energy_level', 'habits_planned', 'planned_task_hours',
            'planned_study_hours', 'planned_deep_work_hours', 'day_of_week', 'is_weekend',
            'prev_productivity_score', 'prev_habit_completion_rate', 'rolling_7d_productivity',
            'habits_completed', 'habit_completion_rate', 'completed_task_hours',
            'task_completion_ratio', 'study_hours', 'deep_work_hours', 'exercise_minutes',
            'mood_score', 'interruptions'
        ][:if(model_mode = 'planning', 11, 20)]) THEN 'other_features'
        WHEN changed_records > 0 THEN 'stale'
        ELSE 'ok'
    END AS status,
    changed_records
FROM wanted
LEFT JOIN saved USING (user_id, model_mode)
LEFT JOIN @_readable_files USING (user_id, model_mode)
