WITH scored AS (
    SELECT *,
        count(*) FILTER (split_name = 'train') OVER () AS n_train,
        avg(productivity_score) FILTER (split_name = 'train') OVER () AS train_mean
    FROM @chronological_split JOIN daily_records USING (user_id, log_date)
)
SELECT split_date, n_train, count(*) AS n_test, train_mean,
    avg(abs(productivity_score - train_mean)) AS mae,
    sqrt(avg((productivity_score - train_mean) ** 2)) AS rmse,
    1 - rmse ** 2 / nullif(var_pop(productivity_score), 0) AS r2
FROM scored
WHERE split_name = 'test'
GROUP BY split_date, n_train, train_mean
