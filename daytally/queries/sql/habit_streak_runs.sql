SELECT habit_id, user_id,
    min(log_date) AS run_start, max(log_date) AS run_end, count(*) AS run_length
FROM @_streak_days
WHERE scheduled AND completed
GROUP BY habit_id, user_id, misses
