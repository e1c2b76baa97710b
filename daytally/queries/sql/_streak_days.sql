-- Each habit's calendar, with its streak after each day and as a report of that day would show it.
WITH broken AS (
    SELECT *,
        count(*) FILTER (scheduled AND NOT completed)
            OVER (PARTITION BY habit_id ORDER BY log_date) AS misses
    FROM @habit_history
),
counted AS (
    SELECT *,
        count(*) FILTER (scheduled AND completed)
            OVER (PARTITION BY habit_id, misses ORDER BY log_date) AS streak
    FROM broken
)
SELECT *,
    CASE
        WHEN scheduled AND NOT completed
            THEN lag(streak, 1, 0) OVER (PARTITION BY habit_id ORDER BY log_date)
        ELSE streak
    END AS reported_streak
FROM counted
