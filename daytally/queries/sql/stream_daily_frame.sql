SELECT * FROM @daily_frame_extract
