WITH scored AS (SELECT user_id, log_date FROM daily_records WHERE productivity_score IS NOT NULL),
dates AS (SELECT list(DISTINCT log_date ORDER BY log_date DESC) AS latest_first FROM scored),
dated AS (
    SELECT *,
        (SELECT latest_first[greatest(round(len(latest_first) * 0.2)::INT, 1)] FROM dates)
            AS split_date
    FROM scored
)
SELECT user_id, log_date, if(log_date < split_date, 'train', 'test') AS split_name, split_date
FROM dated
