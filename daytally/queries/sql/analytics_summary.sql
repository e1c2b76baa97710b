WITH period AS (SELECT * FROM @daily_frame_extract WHERE log_date BETWEEN @today - 29 AND @today)
SELECT user_id,
    count(log_date) AS days_logged,
    count(productivity_score) AS days_scored,
    avg(productivity_score) AS avg_productivity_score,
    first(log_date ORDER BY productivity_score DESC, log_date)
        FILTER (productivity_score IS NOT NULL) AS best_day,
    max(productivity_score) AS best_score,
    avg(sleep_hours) AS avg_sleep_hours,
    avg(energy_level) AS avg_energy_level,
    avg(mood_score) AS avg_mood_score,
    sum(planned_task_hours) AS planned_hours,
    sum(completed_task_hours) AS completed_hours,
    sum(completed_task_hours) / nullif(sum(planned_task_hours), 0) AS task_completion_ratio,
    sum(study_hours) AS study_hours,
    sum(deep_work_hours) AS deep_work_hours,
    avg(deep_work_hours) AS avg_daily_deep_work_hours,
    coalesce(sum(habits_completed), 0) / nullif(sum(habits_planned), 0) AS habit_completion_rate,
    sum(interruptions)::BIGINT AS total_interruptions
FROM app_users LEFT JOIN period USING (user_id)
GROUP BY ALL
