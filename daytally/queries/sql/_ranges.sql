-- Each measure's valid range, and the planned measure that it must not exceed.
SELECT *
FROM (VALUES
    ('sleep_hours', 0, 24, NULL),
    ('energy_level', 1, 10, NULL),
    ('mood_score', 1, 10, NULL),
    ('exercise_minutes', 0, 1440, NULL),
    ('interruptions', 0, 500, NULL),
    ('habits_planned', 0, 100, NULL),
    ('habits_completed', 0, 100, 'habits_planned'),
    ('planned_task_hours', 0, 24, NULL),
    ('completed_task_hours', 0, 24, 'planned_task_hours'),
    ('planned_study_hours', 0, 24, NULL),
    ('study_hours', 0, 24, 'planned_study_hours'),
    ('planned_deep_work_hours', 0, 24, NULL),
    ('deep_work_hours', 0, 24, 'planned_deep_work_hours'),
    ('productivity_score', 0, 100, NULL)
) ranges (measure_name, low, high, plan_name)
