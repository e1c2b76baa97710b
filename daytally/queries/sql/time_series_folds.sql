WITH numbered AS (
    SELECT log_date,
        dense_rank() OVER (ORDER BY log_date DESC) - 1 AS later_dates,
        count(DISTINCT log_date) OVER () // 6 AS block_size
    FROM @chronological_split
    WHERE split_name = 'train'
),
sides AS (
    SELECT log_date, 5 - later_dates // block_size AS block, unnest(range(1, 6))::INT AS fold_number
    FROM numbered
)
SELECT fold_number,
    min(log_date) AS train_start,
    max(log_date) FILTER (block < fold_number) AS train_end,
    min(log_date) FILTER (block = fold_number) AS validation_start,
    max(log_date) FILTER (block = fold_number) AS validation_end,
    count(*) FILTER (block < fold_number) AS train_rows,
    count(*) FILTER (block = fold_number) AS validation_rows
FROM sides
GROUP BY ALL
