SELECT user_id, log_date, @measure_columns(cleaned) FROM @_accepted_cells GROUP BY ALL
