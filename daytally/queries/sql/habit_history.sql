WITH days AS (
    SELECT *, unnest(generate_series(start_date, @today, INTERVAL 1 DAY))::DATE AS log_date
    FROM habits
)
SELECT habit_id, user_id, log_date,
    @scheduled(log_date) AS scheduled,
    habit_record_id IS NOT NULL AS recorded,
    coalesce(r.completed = 1, false) AS completed,
    CASE
        WHEN r.completed = 1 THEN 'done'
        WHEN NOT scheduled THEN '-'
        WHEN recorded THEN 'missed'
        ELSE 'missed (unrecorded)'
    END AS status,
    note
FROM days LEFT JOIN habit_records r USING (habit_id, log_date)
