WITH keyed AS (
    SELECT 'habits' AS table_name, user_id, habit_id AS id, [@folded(habit_name)] AS parts
    FROM habits
    UNION ALL
    SELECT 'time_blocks', user_id, block_id, [log_date::VARCHAR, start_time, end_time, task_name]
    FROM time_blocks
    UNION ALL
    SELECT 'daily_imports', user_id, line_id, [(@date(log_date))::VARCHAR]
    FROM daily_imports
    WHERE @date(log_date) IS NOT NULL
    UNION ALL SELECT 'habit_commands', user_id, command_id, [command_id::TEXT] FROM habit_commands
    UNION ALL SELECT 'block_commands', user_id, command_id, [command_id::TEXT] FROM block_commands
    UNION ALL SELECT 'day_commands', user_id, command_id, [command_id::TEXT] FROM day_commands
)
SELECT table_name, user_id, min(id) AS first_id, max(id) AS last_id, count(*) AS row_count
FROM keyed
GROUP BY table_name, user_id, parts
HAVING count(*) > 1
