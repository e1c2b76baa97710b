WITH hits AS (
    SELECT 'habits' AS table_name, found.habit_id AS row_id, user_id, issued_at, command_id
    FROM habit_commands JOIN @habit_ref_resolve found USING (command_id)
    WHERE verb = 'delete' AND found.habit_id IS NOT NULL
    UNION ALL
    SELECT 'time_blocks', block_id, user_id, issued_at, command_id
    FROM block_commands JOIN time_blocks USING (block_id, user_id)
    WHERE verb = 'delete'
    UNION ALL
    SELECT 'daily_records', daily_record_id, c.user_id, issued_at, command_id
    FROM day_commands c
    JOIN daily_records r ON r.user_id = c.user_id AND r.log_date = @date(c.log_date)
    WHERE verb = 'delete'
),
parents AS (
    SELECT table_name, row_id, user_id,
        first(command_id ORDER BY issued_at, command_id) AS command_id
    FROM hits
    GROUP BY ALL
)
SELECT *, false AS cascaded FROM parents
UNION ALL
SELECT 'habit_records', habit_record_id, user_id, command_id, true
FROM parents JOIN habit_records ON table_name = 'habits' AND habit_id = row_id
UNION ALL
SELECT 'day_photos', photo_id, user_id, command_id, true
FROM parents JOIN day_photos ON table_name = 'daily_records' AND daily_record_id = row_id
