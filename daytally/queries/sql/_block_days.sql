-- Block counts and hours of each user and day that has blocks.
SELECT user_id, log_date,
    count(*) AS block_count,
    count(*) FILTER (completed = 1) AS completed_count,
    count(*) FILTER (created_at::DATE > log_date) AS backfilled_count,
    @hours(true) AS planned_task_hours,
    @hours(completed = 1) AS completed_task_hours,
    @hours(category = 'study') AS planned_study_hours,
    @hours(category = 'study' AND completed = 1) AS study_hours,
    @hours(category = 'deep_work') AS planned_deep_work_hours,
    @hours(category = 'deep_work' AND completed = 1) AS deep_work_hours,
    sum(minutes * completed) / sum(minutes) AS completion_ratio
FROM @_blocks
GROUP BY ALL
