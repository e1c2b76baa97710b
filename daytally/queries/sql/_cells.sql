-- One row per cell of the uploaded lines, with what is wrong with it and its cleaned value.
WITH texts AS (
    SELECT line_id, user_id, @date(log_date) AS log_date, measure_name, @trimmed(cell) AS cell
    FROM daily_imports
    UNPIVOT INCLUDE NULLS (
        cell FOR measure_name IN (COLUMNS(* EXCLUDE (line_id, user_id, log_date)))
    )
),
typed AS (
    SELECT *,
        coalesce(cell, '')
            IN ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NaN', 'nan', 'NULL', 'null', 'None')
            AS missing,
        CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(cell AS DOUBLE) END AS number,
        CASE WHEN number BETWEEN low AND high THEN number END AS valid
    FROM texts JOIN @_ranges USING (measure_name)
)
SELECT c.*,
    NOT c.missing AND c.number IS NULL AS non_numeric,
    c.number IS NOT NULL AND c.valid IS NULL AS out_of_range,
    c.number > plan.number AS above_plan,
    c.valid > plan.valid AS capped,
    if(capped, plan.valid, c.valid) AS cleaned
FROM typed c LEFT JOIN typed plan ON plan.line_id = c.line_id AND plan.measure_name = c.plan_name
