-- A stored record acts as an update that precedes all commands; a delete erases all before it.
WITH accepted AS (
    SELECT DISTINCT *
    FROM day_commands ANTI JOIN @day_command_violations USING (command_id)
    WHERE verb IN ('record', 'delete')
),
steps AS (
    SELECT user_id, @target_date(log_date) AS log_date, verb, command_id,
        sleep_hours, energy_level, mood_score, exercise_minutes, interruptions, productivity_score,
        nullif(@trimmed(journal), '') AS journal,
        coalesce(clear_fields, []) || if(accepted.journal IS NULL, [], ['journal']) AS cleared,
        row_number() OVER (ORDER BY issued_at, command_id) AS step
    FROM accepted
    UNION ALL BY NAME
    SELECT *, 0 AS step FROM daily_records
),
lasting AS (
    SELECT *
    FROM steps
    QUALIFY step > coalesce(
        max(step) FILTER (verb = 'delete') OVER (PARTITION BY user_id, log_date), -1
    )
)
SELECT user_id, log_date,
    @last_written(sleep_hours) AS sleep_hours,
    @last_written(energy_level)::INT AS energy_level,
    @last_written(mood_score)::INT AS mood_score,
    @last_written(exercise_minutes) AS exercise_minutes,
    @last_written(interruptions)::INT AS interruptions,
    @last_written(productivity_score) AS productivity_score,
    @last_written(journal) AS journal,
    arg_max(command_id, step) AS last_command_id
FROM lasting s
GROUP BY user_id, log_date
HAVING min(step) = 0 OR count(s.journal) + count(coalesce(
    s.sleep_hours, s.energy_level, s.mood_score, s.exercise_minutes, s.interruptions,
    s.productivity_score
)) > 0
