-- Ties in rounding go to the even digit of the shortest decimal form.
WITH scored AS (
    SELECT user_id, log_date,
        28 + 9 * sqrt(completed_task_hours) + 7 * ln(1 + deep_work_hours)
        + 1.5 * least(study_hours, 4)
        + 10 * coalesce(habits_completed / nullif(habits_planned, 0), 0)
        - least(15, 1.6 * (sleep_hours - 7.5) ** 2)
        + 1.5 * (energy_level - 5.5) + (mood_score - 6)
        - 0.7 * interruptions * (1 + 0.2 * planned_deep_work_hours)
        + least(exercise_minutes / 15, 4)
        + [-1.5, 0.5, 1, 0.5, -1, -2, -2.5][isodow(log_date)]
        + 0 * sleep_hours * exercise_minutes AS raw_score
    FROM @daily_frame_extract
)
SELECT *, round_even(@score(raw_score)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS rule_score
FROM scored
