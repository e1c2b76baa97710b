WITH train AS (
    SELECT COLUMNS(* EXCLUDE (user_id, log_date, productivity_score, day_of_week))::DOUBLE
    FROM @training_set_prepare
    WHERE log_date < (SELECT min(split_date) FROM @chronological_split)
),
cells AS (
    SELECT *, median(number) OVER (PARTITION BY feature_name) AS median_value,
        coalesce(number, median_value) AS filled
    FROM train UNPIVOT INCLUDE NULLS (number FOR feature_name IN (COLUMNS(*)))
)
SELECT feature_name,
    @in_planning(feature_name) AS in_planning,
    count(*) - count(number) AS missing_count,
    median_value,
    avg(filled) AS mean_value,
    if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale_value
FROM cells
GROUP BY feature_name, median_value
