SELECT user_id, log_date, productivity_score,
    avg(productivity_score) OVER last_week AS mean_7d,
    count(*) OVER last_week AS days_in_window
FROM daily_records
WHERE productivity_score IS NOT NULL
WINDOW last_week AS (PARTITION BY user_id ORDER BY log_date RANGE INTERVAL 6 DAYS PRECEDING)
