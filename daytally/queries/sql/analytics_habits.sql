WITH rated AS (
    SELECT habit_id, user_id, habit_name,
        count(*) FILTER (scheduled AND log_date >= @today - 29) AS scheduled_days,
        count(*) FILTER (scheduled AND completed AND log_date >= @today - 29) AS completed_days,
        completed_days / nullif(scheduled_days, 0) AS completion_rate,
        coalesce(arg_max(reported_streak, log_date), 0) AS current_streak,
        coalesce(max(streak), 0) AS longest_streak
    FROM habits LEFT JOIN @_streak_days USING (habit_id, user_id)
    WHERE archived = 0
    GROUP BY habit_id, user_id, habit_name
)
SELECT *,
    CASE WHEN completion_rate IS NOT NULL THEN
        row_number() OVER (PARTITION BY user_id ORDER BY completion_rate NULLS LAST, habit_id)
    END::INT AS rate_rank
FROM rated
