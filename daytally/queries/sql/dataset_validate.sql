WITH repeats AS (
    SELECT user_id, count(DISTINCT parsed_date) AS days FROM @dataset_date_faults GROUP BY ALL
),
counted AS (
    SELECT user_id,
        count(DISTINCT line_id) AS line_count,
        count(DISTINCT line_id) FILTER (log_date IS NULL) AS bad_date_lines,
        coalesce(max(days), 0) AS duplicate_dates,
        count(*) FILTER (missing) AS missing_cells,
        count(*) FILTER (non_numeric) AS non_numeric_cells,
        count(*) FILTER (out_of_range) AS out_of_range_cells,
        count(*) FILTER (above_plan) AS inconsistent_pairs,
        count(valid) FILTER (measure_name = 'productivity_score') AS usable_lines
    FROM @_cells LEFT JOIN repeats USING (user_id)
    GROUP BY ALL
)
SELECT user_id,
    CASE
        WHEN bad_date_lines > 0 THEN 'bad_dates'
        WHEN duplicate_dates > 0 THEN 'duplicate_dates'
        WHEN non_numeric_cells > 0 THEN 'non_numeric'
        WHEN usable_lines = 0 THEN 'no_scores'
        WHEN missing_cells + out_of_range_cells + inconsistent_pairs > 0 THEN 'warnings'
        ELSE 'ok'
    END AS status,
    * EXCLUDE (user_id)
FROM counted
