SELECT user_id, log_date, printf('%.4g', COLUMNS(* EXCLUDE (user_id, log_date)))::DOUBLE AS "\0"
FROM @daily_frame_extract
