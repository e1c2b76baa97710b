WITH RECURSIVE totals AS (
    SELECT user_id, log_date, floor(COLUMNS('(task|study|work)_hours') * 60 + 0.5)::INT
    FROM @dataset_import_clean
    WHERE COLUMNS('(task|study|work)_hours') IS NOT NULL
),
categories (user_id, log_date, turn, category, planned, done) AS (
    SELECT user_id, log_date, 1, 'study', planned_study_hours, study_hours FROM totals
    UNION ALL
    SELECT user_id, log_date, 2, 'deep_work', planned_deep_work_hours, deep_work_hours FROM totals
    UNION ALL
    SELECT user_id, log_date, 3, 'work',
        planned_task_hours - planned_study_hours - planned_deep_work_hours,
        completed_task_hours - study_hours - deep_work_hours
    FROM totals
),
pieces AS (
    SELECT * FROM categories WHERE planned > 0
    UNION ALL
    SELECT * REPLACE (planned - 120 AS planned, if(done >= 60, done - 120, done) AS done)
    FROM pieces
    WHERE planned > 120
),
placed AS (
    SELECT *, least(planned, 120) AS minutes,
        row_number() OVER in_turn AS block_number,
        (480 - 15 + sum(minutes + 15) OVER in_turn)::INT AS ending
    FROM pieces
    WINDOW in_turn AS (PARTITION BY user_id, log_date ORDER BY turn, planned DESC)
)
SELECT user_id, log_date, block_number::INT AS block_number,
    @clock(ending - minutes) AS start_time,
    @clock(ending) AS end_time,
    category,
    if(category = 'deep_work', 1, 2) AS priority,
    (done >= minutes / 2)::INT AS completed
FROM placed
WHERE ending <= 23 * 60 + 45
