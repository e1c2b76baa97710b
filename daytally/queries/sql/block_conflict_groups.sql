WITH openings AS (
    SELECT DISTINCT user_id, log_date, start_time AS opening
    FROM time_blocks a
    WHERE NOT EXISTS (
        FROM time_blocks b
        WHERE b.user_id = a.user_id AND b.log_date = a.log_date
            AND b.start_time < a.start_time AND a.start_time < b.end_time
    )
),
grouped AS (
    SELECT block_id, user_id, log_date, end_time, minutes, max(opening) AS opening
    FROM @_blocks JOIN openings USING (user_id, log_date)
    WHERE opening <= start_time
    GROUP BY ALL
)
SELECT min(block_id) AS group_id, user_id, log_date, count(*) AS block_count,
    opening AS start_time,
    max(end_time) AS end_time,
    sum(minutes)::BIGINT AS planned_minutes,
    planned_minutes - date_diff('minute', opening::TIME, max(end_time)::TIME) AS excess_minutes
FROM grouped
GROUP BY user_id, log_date, opening
HAVING count(*) > 1
