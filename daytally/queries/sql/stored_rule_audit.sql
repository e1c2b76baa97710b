WITH tested AS (
    SELECT 'habits' AS table_name, habit_id AS row_id, [
        if(length(@trimmed(habit_name)) NOT BETWEEN 1 AND 80, 'bad_name', NULL),
        if(length(@trimmed(description)) > 500, 'long_description', NULL),
        if(start_date > @today, 'future_start_date', NULL)
    ] AS rules
    FROM habits
    UNION ALL
    SELECT 'habit_records', habit_record_id, [
        if(length(@trimmed(note)) > 500, 'long_note', NULL),
        if(log_date > @today, 'future_date', NULL),
        if(log_date < start_date, 'before_start', NULL)
    ]
    FROM habit_records LEFT JOIN habits USING (habit_id)
    UNION ALL
    SELECT 'time_blocks', block_id, [
        if(length(@trimmed(task_name)) NOT BETWEEN 1 AND 120, 'bad_task_name', NULL)
    ]
    FROM time_blocks
    UNION ALL
    SELECT 'daily_records', daily_record_id, [
        if(interruptions > 500, 'bad_interruptions', NULL),
        if(length(@trimmed(journal)) > 20000, 'long_journal', NULL),
        if(log_date > @today, 'future_date', NULL)
    ]
    FROM daily_records
    UNION ALL
    SELECT 'day_photos', photo_id, [if(length(@trimmed(caption)) > 300, 'long_caption', NULL)]
    FROM day_photos
)
SELECT *
FROM (SELECT table_name, row_id, unnest(rules) AS rule_name FROM tested)
WHERE rule_name IS NOT NULL
