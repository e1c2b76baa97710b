WITH lookups AS (
    SELECT DISTINCT command_id, c.user_id, h.habit_id, @target_date(c.log_date) AS report_date,
        CASE
            WHEN h.habit_id IS NULL THEN 'not_found'
            WHEN report_date IS NULL THEN 'bad_date'
            WHEN report_date < h.start_date THEN 'before_start'
            ELSE 'ok'
        END AS status
    FROM habit_commands c
    JOIN @habit_ref_resolve found USING (command_id)
    LEFT JOIN habits h ON h.habit_id = found.habit_id
    WHERE verb IN ('done', 'missed', 'undo')
),
asked AS (
    SELECT DISTINCT habit_id, habit_name, archived, schedule, start_date, report_date
    FROM lookups JOIN habits USING (habit_id)
    WHERE status = 'ok'
),
calendar AS (
    SELECT *, unnest(generate_series(start_date, report_date, INTERVAL 1 DAY))::DATE AS log_date
    FROM asked
),
due AS (
    SELECT habit_id, report_date, log_date, done IS NOT NULL AS is_done,
        count(*) FILTER (done IS NULL AND log_date < report_date)
            OVER (PARTITION BY habit_id, report_date ORDER BY log_date) AS misses
    FROM calendar
    LEFT JOIN (SELECT DISTINCT habit_id, log_date, 1 AS done FROM habit_records WHERE completed = 1)
        USING (habit_id, log_date)
    WHERE @scheduled(log_date)
),
runs AS (
    SELECT habit_id, report_date, misses, count(*) AS days, count(*) FILTER (is_done) AS streak
    FROM due
    GROUP BY ALL
),
answers AS (
    SELECT habit_id, habit_name, archived, report_date,
        coalesce(sum(days), 0)::BIGINT AS scheduled_days,
        coalesce(sum(streak), 0)::BIGINT AS completed_days,
        completed_days / nullif(scheduled_days, 0) AS completion_rate,
        coalesce(arg_max(streak, misses), 0) AS current_streak,
        coalesce(max(streak), 0) AS longest_streak
    FROM asked LEFT JOIN runs USING (habit_id, report_date)
    GROUP BY habit_id, habit_name, archived, report_date
)
SELECT command_id, user_id, status, answers.*
FROM lookups
LEFT JOIN answers
    ON answers.habit_id = lookups.habit_id AND answers.report_date = lookups.report_date
