SELECT * RENAME (planned_task_hours AS planned_hours, completed_task_hours AS completed_hours)
FROM @_block_days
