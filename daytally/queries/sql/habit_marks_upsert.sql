-- A stored record acts as a mark that precedes all commands; an undo erases all before it.
WITH accepted AS (
    SELECT DISTINCT h.habit_id, @target_date(log_date) AS marked_day, verb, issued_at, command_id,
        nullif(@trimmed(note), '') AS note
    FROM habit_commands
    ANTI JOIN @habit_command_violations USING (command_id)
    JOIN @habit_ref_resolve found USING (command_id)
    JOIN habits h ON h.habit_id = found.habit_id
    WHERE verb = 'undo' OR verb IN ('done', 'missed') AND marked_day >= h.start_date
),
steps AS (
    SELECT habit_id, marked_day AS log_date, verb, note, command_id,
        row_number() OVER (ORDER BY issued_at, command_id) AS step
    FROM accepted
    UNION ALL
    SELECT habit_id, log_date, if(completed = 1, 'done', 'missed'), note, NULL, 0 FROM habit_records
),
lasting AS (
    SELECT *
    FROM steps
    QUALIFY step > coalesce(
        max(step) FILTER (verb = 'undo') OVER (PARTITION BY habit_id, log_date), -1
    )
)
SELECT habit_id, log_date,
    (arg_max(verb, step) = 'done')::INT AS completed,
    arg_max(note, step) AS note,
    arg_max(command_id, step) AS last_command_id
FROM lasting
GROUP BY ALL
