SELECT habit_id, user_id, completed_days, last_completed, current_streak, longest_streak
FROM @habit_stats
JOIN (SELECT habit_id, max(run_end) AS last_completed FROM @habit_streak_runs GROUP BY ALL)
    USING (habit_id)
