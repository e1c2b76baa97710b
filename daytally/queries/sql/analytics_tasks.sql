WITH time_per_category AS (
    SELECT user_id, category, minutes, completed
    FROM @_blocks SEMI JOIN app_users USING (user_id)
    WHERE log_date BETWEEN @today - 29 AND @today
    UNION ALL
    SELECT user_id, unnest(['study', 'deep_work']), 0, 0 FROM app_users
)
SELECT user_id, category,
    @hours(true) AS planned_hours,
    @hours(completed = 1) AS completed_hours,
    completed_hours / nullif(planned_hours, 0) AS completion_ratio
FROM time_per_category
GROUP BY user_id, category
