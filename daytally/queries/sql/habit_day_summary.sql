WITH days AS (
    SELECT user_id,
        unnest(generate_series(min(start_date), @today, INTERVAL 1 DAY))::DATE AS log_date
    FROM habits
    GROUP BY user_id
)
SELECT user_id, log_date,
    habits_planned::BIGINT AS habits_planned,
    habits_completed::BIGINT AS habits_completed,
    records_logged
FROM @_measures_of_days
