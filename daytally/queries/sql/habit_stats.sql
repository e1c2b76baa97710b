SELECT habit_id, user_id,
    count(*) FILTER (scheduled) AS scheduled_days,
    count(*) FILTER (scheduled AND completed) AS completed_days,
    completed_days / nullif(scheduled_days, 0) AS completion_rate,
    coalesce(arg_max(reported_streak, log_date), 0) AS current_streak,
    coalesce(max(streak), 0) AS longest_streak
FROM habits LEFT JOIN @_streak_days USING (habit_id, user_id)
WHERE archived = 0
GROUP BY habit_id, user_id
