WITH tested AS (
    SELECT command_id, user_id, unnest([
        if(log_date IS NOT NULL AND @date(log_date) IS NULL
            AND NOT (verb = 'add' AND log_date = ''), 'bad_date', NULL),
        if(@minute(start_time) IS NULL AND (verb = 'add' OR start_time IS NOT NULL),
            'bad_start_time', NULL),
        if(@minute(end_time) IS NULL AND (verb = 'add' OR end_time IS NOT NULL),
            'bad_end_time', NULL),
        if(@minute(end_time) <= @minute(start_time), 'end_not_after_start', NULL),
        if(coalesce(length(@trimmed(task_name)) NOT BETWEEN 1 AND 120, verb = 'add'),
            'bad_task_name', NULL),
        if(@normalised(category)
            NOT IN ('study', 'deep_work', 'work', 'exercise', 'admin', 'personal', 'other'),
            'bad_category', NULL),
        if(priority NOT BETWEEN 1 AND 3, 'bad_priority', NULL),
        if(verb = 'edit' AND priority IS NULL
            AND coalesce(log_date, start_time, end_time, task_name, category) IS NULL,
            'nothing_to_update', NULL)
    ]) AS rule_name
    FROM block_commands
    WHERE verb IN ('add', 'edit')
)
SELECT DISTINCT * FROM tested WHERE rule_name IS NOT NULL
