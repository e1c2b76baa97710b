-- The cleaned measures and derived inputs of each row of an enclosing daily table "raw_days".
WITH cells AS (
    SELECT *, CASE WHEN number BETWEEN low AND high THEN number END AS valid
    FROM (
        FROM raw_days
        UNPIVOT INCLUDE NULLS (number FOR measure_name IN (COLUMNS(* EXCLUDE (user_id, log_date))))
    )
    JOIN @_ranges USING (measure_name)
),
capped AS (
    SELECT c.user_id, c.log_date, c.measure_name,
        if(c.valid > plan.valid, plan.valid, c.valid) AS cleaned
    FROM cells c
    LEFT JOIN cells plan
        ON plan.user_id = c.user_id AND plan.log_date = c.log_date
        AND plan.measure_name = c.plan_name
),
rated AS (
    SELECT *,
        (isodow(log_date) - 1)::INT AS day_of_week,
        (isodow(log_date) > 5)::INT AS is_weekend,
        habits_completed / nullif(habits_planned, 0) AS habit_completion_rate,
        completed_task_hours / nullif(planned_task_hours, 0) AS task_completion_ratio
    FROM (SELECT user_id, log_date, @measure_columns(cleaned) FROM capped GROUP BY ALL)
)
SELECT d.*,
    eve.productivity_score AS prev_productivity_score,
    eve.habit_completion_rate AS prev_habit_completion_rate,
    (
        SELECT CASE WHEN count(productivity_score) >= 3 THEN avg(productivity_score) END
        FROM rated past
        WHERE past.user_id = d.user_id AND past.log_date BETWEEN d.log_date - 7 AND d.log_date - 1
    ) AS rolling_7d_productivity
FROM rated d LEFT JOIN rated eve ON eve.user_id = d.user_id AND eve.log_date = d.log_date - 1
