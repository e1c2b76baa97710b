SELECT habit_id, user_id, habit_name, description, schedule, start_date,
    @scheduled(@today) AS due_today,
    due_today AND habit_id NOT IN (
        SELECT habit_id FROM habit_records WHERE log_date = @today AND completed = 1
    ) AS open_today,
    [
        upcoming
        FOR upcoming IN [greatest(@today + 1, start_date) + n::INT FOR n IN range(7)]
        IF @scheduled(upcoming)
    ][1] AS next_due
FROM habits
WHERE archived = 0
