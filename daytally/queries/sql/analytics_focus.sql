WITH totals AS (
    SELECT user_id,
        @hours(category = 'study') AS planned_study_hours,
        @hours(category = 'study' AND completed = 1) AS study_hours,
        @hours(category = 'deep_work') AS planned_deep_work_hours,
        @hours(category = 'deep_work' AND completed = 1) AS deep_work_hours
    FROM app_users LEFT JOIN (SELECT * FROM @_blocks WHERE log_date <= @today) USING (user_id)
    GROUP BY ALL
),
logged AS (SELECT * FROM @daily_frame_extract WHERE log_date <= @today),
per_day AS (
    SELECT user_id,
        avg(study_hours) AS avg_study_hours,
        avg(deep_work_hours) AS avg_deep_work_hours,
        first(log_date ORDER BY deep_work_hours DESC, log_date) AS best_deep_work_day,
        max(deep_work_hours) AS best_deep_work_hours
    FROM logged
    GROUP BY ALL
),
correlated AS (
    SELECT user_id, round(corr(deep_work_hours, productivity_score), 6) AS deep_work_score_corr
    FROM logged
    WHERE productivity_score IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
        AND count(DISTINCT deep_work_hours) > 1
        AND count(DISTINCT productivity_score) > 1
)
SELECT * FROM totals LEFT JOIN per_day USING (user_id) LEFT JOIN correlated USING (user_id)
