SELECT request_id, user_id, model_mode, log_date, status,
    [name FOR name IN lacking IF name IS NOT NULL AND status = 'missing_input'] AS missing_inputs
FROM @_requests
