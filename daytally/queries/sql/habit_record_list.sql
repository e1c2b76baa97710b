SELECT habit_record_id, user_id, log_date, habit_id, habit_name, completed, note
FROM habit_records JOIN habits USING (habit_id)
