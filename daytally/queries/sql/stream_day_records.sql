SELECT * FROM @day_record_merge
