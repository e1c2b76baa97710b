WITH audited AS (
    SELECT user_id, max(log_date) AS log_date
    FROM daily_records
    WHERE productivity_score IS NOT NULL
    GROUP BY ALL
),
logged AS (SELECT * FROM @daily_frame_extract),
as_logged AS (WITH raw_days AS (FROM logged) SELECT * FROM @_inputs_of_raw_days),
as_hidden AS (
    WITH raw_days AS (
        SELECT * FROM logged ANTI JOIN audited USING (user_id, log_date)
        UNION ALL BY NAME
        SELECT user_id, log_date, sleep_hours, energy_level, COLUMNS('planned')
        FROM logged SEMI JOIN audited USING (user_id, log_date)
    )
    SELECT * FROM @_inputs_of_raw_days
),
both_versions AS (
    SELECT user_id, COLUMNS(* EXCLUDE (user_id, log_date, productivity_score))::DOUBLE
    FROM (FROM as_logged UNION ALL FROM as_hidden) SEMI JOIN audited USING (user_id, log_date)
),
compared AS (
    SELECT feature_name, user_id, count(number) = 1 OR max(number) - min(number) > 1e-9 AS changed
    FROM both_versions
    UNPIVOT INCLUDE NULLS (number FOR feature_name IN (COLUMNS(* EXCLUDE (user_id))))
    GROUP BY ALL
)
SELECT feature_name, @in_planning(feature_name) AS in_planning,
    count(*) AS days_checked, count(*) FILTER (changed) AS values_changed
FROM compared
GROUP BY feature_name
