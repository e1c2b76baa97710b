"""Shared data definitions: daily measures, their valid ranges and allowed values."""

DAY_KEY = ["user_id", "log_date"]

SCORE = "productivity_score"

# Daily measures in dataset column order, each with its valid range (inclusive).
MEASURE_RANGES = {
    "sleep_hours": (0, 24),
    "energy_level": (1, 10),
    "mood_score": (1, 10),
    "exercise_minutes": (0, 1440),
    "interruptions": (0, 500),
    "habits_planned": (0, 100),
    "habits_completed": (0, 100),
    "planned_task_hours": (0, 24),
    "completed_task_hours": (0, 24),
    "planned_study_hours": (0, 24),
    "study_hours": (0, 24),
    "planned_deep_work_hours": (0, 24),
    "deep_work_hours": (0, 24),
    "productivity_score": (0, 100),
}
MEASURES = list(MEASURE_RANGES)

# Maps each actual measure to the planned measure it should not exceed.
PLANNED_MEASURE_BY_ACTUAL = {
    "habits_completed": "habits_planned",
    "completed_task_hours": "planned_task_hours",
    "study_hours": "planned_study_hours",
    "deep_work_hours": "planned_deep_work_hours",
}

# User-entered measures of a daily record, with their storage types.
RECORD_MEASURE_TYPES = {
    "sleep_hours": "double",
    "energy_level": "int",
    "mood_score": "int",
    "exercise_minutes": "double",
    "interruptions": "int",
    "productivity_score": "double",
}

# Allowed values for habits and time blocks.
SCHEDULES = ["daily", "weekdays", "weekends"]
CATEGORIES = ["study", "deep_work", "work", "exercise", "admin", "personal", "other"]
FOCUS_CATEGORIES = ["study", "deep_work"]
PRIORITY_LABELS = {1: "high", 2: "medium", 3: "low"}

# Maximum length of each text field after trimming, in code points.
TEXT_LIMITS = {
    "habit_name": 80,
    "description": 500,
    "note": 500,
    "task_name": 120,
    "journal": 20_000,
    "caption": 300,
}

# Allowed file types and maximum size for photos attached to a day.
PHOTO_EXTENSIONS = ["jpg", "jpeg", "png", "gif", "webp", "heic", "bmp"]
MAX_PHOTO_BYTES = 25 * 1024 * 1024
