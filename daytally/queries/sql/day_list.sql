SELECT user_id, log_date,
    row_number() OVER (PARTITION BY user_id ORDER BY log_date) AS list_position,
    sleep_hours, energy_level, mood_score, exercise_minutes, interruptions, productivity_score,
    left(coalesce(journal, ''), 30) AS journal_start
FROM daily_records
WHERE log_date <= @today
