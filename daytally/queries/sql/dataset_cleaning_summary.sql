SELECT user_id,
    count(DISTINCT line_id) AS rows_in,
    count(cleaned) FILTER (measure_name = 'productivity_score') AS rows_out,
    rows_in - rows_out AS rows_dropped,
    count(*) FILTER (out_of_range) AS values_nulled,
    count(*) FILTER (capped) AS values_capped
FROM @_accepted_cells
GROUP BY user_id
