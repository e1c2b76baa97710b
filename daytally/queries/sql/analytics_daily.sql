SELECT user_id, log_date, productivity_score, sleep_hours, energy_level, planned_task_hours,
    completed_task_hours, deep_work_hours, habits_planned, habits_completed,
    completed_task_hours / nullif(planned_task_hours, 0) AS task_completion,
    habits_completed / nullif(habits_planned, 0) AS habit_rate
FROM @daily_frame_extract
WHERE log_date BETWEEN @today - 29 AND @today
