SELECT measure_name,
    count(*) FILTER (missing) AS missing_cells,
    count(*) FILTER (non_numeric) AS non_numeric_cells,
    count(*) FILTER (out_of_range) AS out_of_range_cells,
    count(valid) AS valid_cells,
    CASE WHEN r.plan_name IS NOT NULL THEN count(*) FILTER (above_plan) END AS above_planned,
    count(DISTINCT user_id) FILTER (non_numeric OR out_of_range OR above_plan) AS users_affected
FROM @_ranges r LEFT JOIN @_cells USING (measure_name)
GROUP BY measure_name, r.plan_name
