WITH answerable AS (SELECT * FROM @_requests WHERE status = 'ok'),
morning AS (
    SELECT request_id, model_mode, r.sleep_hours, r.energy_level, r.habits_planned,
        r.planned_task_hours, r.planned_study_hours, r.planned_deep_work_hours,
        (isodow(r.log_date) - 1)::INT AS day_of_week,
        (isodow(r.log_date) > 5)::INT AS is_weekend,
        coalesce(r.prev_productivity_score, eve.productivity_score) AS prev_productivity_score,
        eve.habits_completed / nullif(eve.habits_planned, 0) AS prev_habit_completion_rate,
        (
            SELECT CASE WHEN count(productivity_score) >= 3 THEN avg(productivity_score) END
            FROM daily_records past
            WHERE past.user_id = r.user_id
                AND past.log_date BETWEEN r.log_date - 7 AND r.log_date - 1
        ) AS rolling_7d_productivity
    FROM answerable r
    LEFT JOIN @daily_frame_extract eve ON eve.user_id = r.user_id AND eve.log_date = r.log_date - 1
),
evening AS (
    SELECT request_id, habits_completed,
        least(habits_completed, habits_planned) / nullif(habits_planned, 0)
            AS habit_completion_rate,
        completed_task_hours,
        least(completed_task_hours, planned_task_hours) / nullif(planned_task_hours, 0)
            AS task_completion_ratio,
        study_hours, deep_work_hours, exercise_minutes, mood_score, interruptions
    FROM answerable
    WHERE model_mode = 'retrospective'
)
SELECT *,
    if(prev_productivity_score IS NULL, ['prev_productivity_score'], [])
    || if(prev_habit_completion_rate IS NULL, ['prev_habit_completion_rate'], [])
    || if(rolling_7d_productivity IS NULL, ['rolling_7d_productivity'], []) AS imputed_lags
FROM morning LEFT JOIN evening USING (request_id)
