WITH entries AS (
    SELECT *, unnest(json_keys(doc, '$.test_metrics')) AS model_name FROM @_readable_files
),
figures AS (
    SELECT *, doc -> 'test_metrics' -> model_name AS tested, doc -> 'cv' -> model_name AS validated
    FROM entries
)
SELECT user_id, model_mode, model_name,
    model_name IS NOT DISTINCT FROM @json_text(doc -> 'selected_model') AS is_selected,
    @json_number(validated -> 'rmse_mean') AS cv_rmse,
    @json_number(tested -> 'mae') AS test_mae,
    @json_number(tested -> 'rmse') AS test_rmse,
    @json_number(tested -> 'r2') AS test_r2,
    @json_text(doc -> 'source') AS data_source,
    @json_count(doc -> 'n_train') AS n_train,
    @json_count(doc -> 'n_test') AS n_test,
    @date(doc ->> '$.train_period[0]') AS train_start,
    @date(doc ->> '$.train_period[1]') AS train_end,
    @date(doc ->> '$.test_period[0]') AS test_start,
    @date(doc ->> '$.test_period[1]') AS test_end
FROM figures
