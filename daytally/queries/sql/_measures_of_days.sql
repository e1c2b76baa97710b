-- The measures of each row of an enclosing table "days" of user_id and log_date.
WITH marks AS (SELECT * FROM habit_records JOIN habits USING (habit_id)),
planned AS (
    SELECT user_id, log_date, count(*) AS planned, count(*) FILTER (completed = 1) AS done
    FROM days
    JOIN habits USING (user_id)
    LEFT JOIN habit_records USING (habit_id, log_date)
    WHERE @scheduled(log_date) AND (archived = 0 OR completed = 1)
    GROUP BY ALL
),
logged AS (SELECT user_id, log_date, count(*) AS records_logged FROM marks GROUP BY ALL)
SELECT user_id, log_date,
    sleep_hours,
    energy_level::DOUBLE AS energy_level,
    mood_score::DOUBLE AS mood_score,
    exercise_minutes,
    interruptions::DOUBLE AS interruptions,
    coalesce(planned, 0)::DOUBLE AS habits_planned,
    CASE WHEN records_logged > 0 THEN coalesce(done, 0) END::DOUBLE AS habits_completed,
    coalesce(planned_task_hours, 0) AS planned_task_hours,
    coalesce(completed_task_hours, 0) AS completed_task_hours,
    coalesce(planned_study_hours, 0) AS planned_study_hours,
    coalesce(study_hours, 0) AS study_hours,
    coalesce(planned_deep_work_hours, 0) AS planned_deep_work_hours,
    coalesce(deep_work_hours, 0) AS deep_work_hours,
    productivity_score,
    coalesce(block_count, 0) AS block_count,
    coalesce(records_logged, 0) AS records_logged
FROM days
LEFT JOIN daily_records USING (user_id, log_date)
LEFT JOIN @_block_days USING (user_id, log_date)
LEFT JOIN planned USING (user_id, log_date)
LEFT JOIN logged USING (user_id, log_date)
