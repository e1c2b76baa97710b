SELECT block_id, user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY log_date, start_time, block_id)
        AS list_position,
    log_date, start_time, end_time, minutes / 60 AS duration_hours, task_name, category,
    ['high', 'medium', 'low'][priority] AS priority_label,
    completed = 1 AS completed
FROM @_blocks
