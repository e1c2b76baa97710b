WITH raw_days AS (SELECT * FROM @daily_frame_extract)
SELECT * FROM @_inputs_of_raw_days WHERE productivity_score IS NOT NULL
