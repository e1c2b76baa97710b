SELECT * FROM @habit_marks_upsert
