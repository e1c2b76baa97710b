WITH weeks AS (
    SELECT user_id, date_trunc('week', log_date)::DATE AS week_start,
        count(*) AS days_logged,
        avg(productivity_score) AS avg_score,
        avg(sleep_hours) AS avg_sleep,
        sum(planned_task_hours) AS planned_hours,
        sum(completed_task_hours) AS completed_hours,
        sum(study_hours) AS study_hours,
        sum(deep_work_hours) AS deep_work_hours,
        sum(habits_planned)::BIGINT AS habits_planned,
        coalesce(sum(habits_completed), 0)::BIGINT AS habits_completed
    FROM @daily_frame_extract
    WHERE log_date <= @today
    GROUP BY ALL
)
SELECT *,
    completed_hours / nullif(planned_hours, 0) AS completion_ratio,
    habits_completed / nullif(habits_planned, 0) AS habit_rate
FROM weeks
