WITH candidates AS (
    SELECT *,
        unnest(['linear_regression', 'decision_tree', 'random_forest']) AS model_name,
        unnest([1, 2, 3]) AS complexity
    FROM @_readable_files
),
rated AS (
    SELECT *, @json_number(doc -> 'cv' -> model_name -> 'rmse_mean') AS rmse FROM candidates
),
usable AS (
    SELECT *, min(rmse) OVER (PARTITION BY file_id) AS best_rmse
    FROM rated
    WHERE isfinite(rmse) AND rmse >= 0
)
SELECT user_id, model_mode, best_rmse, model_name AS chosen_model, rmse AS chosen_rmse,
    model_name IS DISTINCT FROM @json_text(doc -> 'selected_model') AS differs
FROM usable
WHERE rmse <= best_rmse * 1.02
QUALIFY complexity = min(complexity) OVER (PARTITION BY file_id)
