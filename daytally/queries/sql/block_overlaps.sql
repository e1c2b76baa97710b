SELECT a.block_id, user_id, log_date,
    count(*) AS overlap_count,
    first(b.block_id ORDER BY b.start_time, b.block_id) AS first_conflict_id,
    bool_or((b.start_time, b.block_id) < (a.start_time, a.block_id)) AS starts_inside_earlier
FROM time_blocks a JOIN time_blocks b USING (user_id, log_date)
WHERE a.block_id <> b.block_id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
