WITH tested AS (
    SELECT command_id, user_id, unnest(
        if(verb IN ('add', 'edit'), [
            if(coalesce(length(@trimmed(habit_name)) NOT BETWEEN 1 AND 80, verb = 'add'),
                'bad_name', NULL),
            if(length(@trimmed(description)) > 500, 'long_description', NULL),
            if(@normalised(schedule) NOT IN ('daily', 'weekdays', 'weekends'),
                'bad_schedule', NULL),
            if(start_date IS NOT NULL AND @date(start_date) IS NULL
                AND NOT (verb = 'add' AND start_date = ''), 'bad_start_date', NULL),
            if(@date(start_date) > issued_at::DATE, 'future_start_date', NULL),
            if(verb = 'edit' AND archived IS NULL
                AND coalesce(habit_name, description, schedule, start_date) IS NULL,
                'nothing_to_update', NULL)
        ], [])
        || if(verb IN ('done', 'missed', 'undo'), [
            if(@target_date(log_date) IS NULL, 'bad_date', NULL),
            if(verb <> 'undo' AND @target_date(log_date) > issued_at::DATE, 'future_date', NULL),
            if(verb <> 'undo' AND length(@trimmed(note)) > 500, 'long_note', NULL)
        ], [])
    ) AS rule_name
    FROM habit_commands
)
SELECT DISTINCT * FROM tested WHERE rule_name IS NOT NULL
