-- Time blocks with their length in minutes.
SELECT *, date_diff('minute', start_time::TIME, end_time::TIME) AS minutes
FROM time_blocks
