"""Feature lists for each mode, and feature engineering on the daily table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, try_divide, weekday, when

from daytally.errors import DataError
from daytally.functions.numeric import clip
from daytally.functions.schedule import is_weekend
from daytally.measures import SCORE
from daytally.models import MODES, PLANNING
from daytally.operators.cleaning import clean

# Features known at the start of the day, in the order that saved models list them.
PLANNING_INPUTS = [
    "sleep_hours",
    "energy_level",
    "habits_planned",
    "planned_task_hours",
    "planned_study_hours",
    "planned_deep_work_hours",
    "day_of_week",
    "is_weekend",
    "prev_productivity_score",
    "prev_habit_completion_rate",
    "rolling_7d_productivity",
]

# Features known only after the day has ended.
POST_DAY_FEATURES = [
    "habits_completed",
    "habit_completion_rate",
    "completed_task_hours",
    "task_completion_ratio",
    "study_hours",
    "deep_work_hours",
    "exercise_minutes",
    "mood_score",
    "interruptions",
]

ALL_FEATURES = PLANNING_INPUTS + POST_DAY_FEATURES
LAG_FEATURES = [
    "prev_productivity_score",
    "prev_habit_completion_rate",
    "rolling_7d_productivity",
]

WEEKDAY = "day_of_week"
WEEKDAY_ONE_HOT_COLUMNS = [f"{WEEKDAY}_{day}" for day in range(7)]

HISTORY_DAYS = 7
MIN_HISTORY_SCORES = 3


def get_mode_features(mode: str) -> list[str]:
    """Return the feature names for a mode."""
    if mode not in MODES:
        raise DataError(f"unknown mode {mode!r}; choose {' or '.join(MODES)}")
    require_no_leakage(PLANNING_INPUTS)
    return list(PLANNING_INPUTS if mode == PLANNING else ALL_FEATURES)


def get_numeric_features(mode: str) -> list[str]:
    """Return the features of a mode that are imputed and scaled: all except the weekday."""
    return [name for name in get_mode_features(mode) if name != WEEKDAY]


def require_no_leakage(inputs: Iterable[str]) -> None:
    """Raise ``DataError`` if any planning feature would leak the day's outcome."""
    if leaky_features := [
        name for name in inputs if name == SCORE or name in POST_DAY_FEATURES
    ]:
        raise DataError(f"not known at the start of a day: {', '.join(leaky_features)}")


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``DataError`` listing any required columns that are missing from ``rows``."""
    if missing_columns := [name for name in names if name not in rows.columns]:
        raise DataError(f"the rows lack the model inputs {', '.join(missing_columns)}")


def build_labelled_rows(days: DataFrame) -> DataFrame:
    """Clean a daily table and add features. Unscored days are dropped after computing the lags."""
    return with_features(clean(days)).filter(isnotnull(SCORE))


def with_features(days: DataFrame) -> DataFrame:
    """Add all derived features to a daily table."""
    return with_lag_features(with_same_day_features(days))


def with_same_day_features(days: DataFrame) -> DataFrame:
    """Add the row-level features: weekday, weekend flag and completion ratios."""
    habit_rate = try_divide("habits_completed", "habits_planned")
    task_ratio = try_divide("completed_task_hours", "planned_task_hours")
    return days.withColumns(
        {
            WEEKDAY: weekday("log_date"),
            "is_weekend": is_weekend("log_date").cast("int"),
            "habit_completion_rate": clip(habit_rate, 0, 1),
            "task_completion_ratio": clip(task_ratio, 0, 1),
        }
    )


def with_lag_features(days: DataFrame) -> DataFrame:
    """Add lag and rolling features. Range frames span calendar days, so gaps never extend them.

    The windows order by the date column itself, so they share a sort with other daily windows.
    """

    def trailing_agg(days: int, agg_expr: str) -> Column:
        frame = f"range between {days} preceding and 1 preceding"
        return expr(f"{agg_expr} over (partition by user_id order by log_date {frame})")

    has_min_history = (
        trailing_agg(HISTORY_DAYS, f"count({SCORE})") >= MIN_HISTORY_SCORES
    )
    return days.withColumns(
        {
            "prev_productivity_score": trailing_agg(1, f"max({SCORE})"),
            "prev_habit_completion_rate": trailing_agg(1, "max(habit_completion_rate)"),
            "rolling_7d_productivity": when(
                has_min_history, trailing_agg(HISTORY_DAYS, f"avg({SCORE})")
            ),
        }
    )
