WITH logged AS (SELECT * FROM @daily_frame_extract),
remaining AS (
    SELECT *
    FROM @_cells ANTI JOIN logged USING (user_id, log_date)
    QUALIFY log_date IS NULL OR line_id = max(line_id) OVER (PARTITION BY user_id, log_date)
)
SELECT user_id, log_date, 'logged' AS origin, * EXCLUDE (user_id, log_date) FROM logged
UNION ALL
SELECT user_id, log_date, 'file', @measure_columns(number)
FROM remaining
WHERE user_id NOT IN (SELECT user_id FROM remaining WHERE log_date IS NULL OR non_numeric)
GROUP BY user_id, log_date
