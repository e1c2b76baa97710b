SELECT habit_id, user_id, date_trunc('week', log_date)::DATE AS week_start,
    count(*) FILTER (scheduled) AS scheduled_days,
    count(*) FILTER (scheduled AND completed) AS completed_days,
    completed_days / nullif(scheduled_days, 0) AS completion_rate,
    arg_max(reported_streak, log_date) AS current_streak,
    max(max(streak)) OVER (PARTITION BY habit_id ORDER BY week_start) AS longest_streak
FROM habits JOIN @_streak_days USING (habit_id, user_id)
WHERE archived = 0
GROUP BY habit_id, user_id, week_start
