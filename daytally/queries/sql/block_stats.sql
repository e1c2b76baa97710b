WITH time_per_category AS (
    SELECT user_id, category, minutes, completed FROM @_blocks
    UNION ALL
    SELECT user_id, unnest(['study', 'deep_work']), 0, 0 FROM app_users
),
categories AS (
    SELECT user_id, category,
        @hours(true) AS planned_hours, @hours(completed = 1) AS completed_hours
    FROM time_per_category
    GROUP BY ALL
),
listed AS (
    SELECT user_id,
        list(struct_pack(category, planned_hours, completed_hours) ORDER BY category)
            AS hours_by_category
    FROM categories
    GROUP BY ALL
),
totals AS (
    SELECT user_id,
        count(block_id) AS block_count,
        count(*) FILTER (completed = 1) AS completed_count,
        @hours(true) AS planned_hours,
        @hours(completed = 1) AS completed_hours,
        sum(minutes * completed) / sum(minutes) AS completion_ratio,
        @hours(category = 'study') AS planned_study_hours,
        @hours(category = 'study' AND completed = 1) AS study_hours,
        @hours(category = 'deep_work') AS planned_deep_work_hours,
        @hours(category = 'deep_work' AND completed = 1) AS deep_work_hours
    FROM app_users LEFT JOIN @_blocks USING (user_id)
    GROUP BY ALL
)
SELECT * FROM totals JOIN listed USING (user_id)
