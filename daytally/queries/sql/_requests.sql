-- Each request once, with its status and the measures that overrides and stored values give it.
WITH requests AS (
    SELECT DISTINCT request_id, user_id, issued_at, overrides AS o,
        coalesce(model_mode, 'planning') AS model_mode, @target_date(log_date) AS log_date
    FROM predict_requests
),
days AS (SELECT DISTINCT user_id, log_date FROM requests WHERE log_date IS NOT NULL),
stored AS (SELECT * FROM @_measures_of_days),
bad_overrides AS (
    SELECT request_id
    FROM (
        FROM (SELECT request_id, unnest(o) FROM requests)
        UNPIVOT (number FOR measure_name IN (COLUMNS(* EXCLUDE (request_id))))
    )
    LEFT JOIN @_ranges USING (measure_name)
    WHERE isnan(number) OR number NOT BETWEEN coalesce(low, 0) AND coalesce(high, 100)
),
filled AS (
    SELECT request_id, user_id, model_mode, log_date, issued_at, o.prev_productivity_score,
        coalesce(o.sleep_hours, s.sleep_hours) AS sleep_hours,
        coalesce(o.energy_level, s.energy_level) AS energy_level,
        coalesce(o.mood_score, s.mood_score) AS mood_score,
        coalesce(o.exercise_minutes, s.exercise_minutes) AS exercise_minutes,
        coalesce(o.interruptions, s.interruptions) AS interruptions,
        coalesce(
            o.habits_planned, if(user_id IN (SELECT user_id FROM habits), s.habits_planned, NULL)
        ) AS habits_planned,
        coalesce(o.habits_completed, s.habits_completed) AS habits_completed,
        coalesce(o.planned_task_hours, b.planned_task_hours) AS planned_task_hours,
        coalesce(o.completed_task_hours, b.completed_task_hours) AS completed_task_hours,
        coalesce(o.planned_study_hours, b.planned_study_hours, 0) AS planned_study_hours,
        coalesce(o.study_hours, b.study_hours) AS study_hours,
        coalesce(o.planned_deep_work_hours, b.planned_deep_work_hours, 0)
            AS planned_deep_work_hours,
        coalesce(o.deep_work_hours, b.deep_work_hours) AS deep_work_hours
    FROM requests
    LEFT JOIN stored s USING (user_id, log_date)
    LEFT JOIN @_block_days b USING (user_id, log_date)
),
examined AS (
    SELECT *, [
        if(sleep_hours IS NULL, 'sleep_hours', NULL),
        if(energy_level IS NULL, 'energy_level', NULL),
        if(habits_planned IS NULL, 'habits_planned', NULL),
        if(planned_task_hours IS NULL, 'planned_task_hours', NULL),
        if(habits_completed IS NULL, 'habits_completed', NULL),
        if(completed_task_hours IS NULL, 'completed_task_hours', NULL),
        if(mood_score IS NULL, 'mood_score', NULL),
        if(interruptions IS NULL, 'interruptions', NULL)
    ][:if(model_mode = 'planning', 4, 8)] AS lacking
    FROM filled
)
SELECT *,
    CASE
        WHEN log_date IS NULL THEN 'bad_date'
        WHEN model_mode = 'retrospective' AND log_date > issued_at::DATE THEN 'future_day'
        WHEN request_id IN (FROM bad_overrides) THEN 'bad_override'
        WHEN list_count(lacking) > 0 THEN 'missing_input'
        ELSE 'ok'
    END AS status
FROM examined
