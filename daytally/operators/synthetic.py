"""A synthetic starter dataset, for trying the models before any real data has been logged.

Every random value is a hash of the seed, user, date and variable name. Each row is therefore
computed on its own: no shuffle is needed, and task retries are deterministic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    cos,
    date_sub,
    exp,
    explode,
    expr,
    floor,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from daytally.errors import DataError
from daytally.functions.numeric import clip, total
from daytally.functions.schedule import date_sequence, is_weekend
from daytally.measures import DAY_KEY, MEASURE_RANGES, MEASURES, SCORE
from daytally.operators.scoring import SELF_REPORTED, raw_score, shown_score
from daytally.period import Period, date_literal
from daytally.sources.scratch import materialize

# Fraction of days on which each value is missing, simulating users who forget to log it.
MISSING_RATES = {**dict.fromkeys(SELF_REPORTED, 0.02), SCORE: 0.005}

# Number of days for which a random shock affects the latent state.
_LATENT_PERIOD_DAYS = 9


def generate_days(app_users: DataFrame, period: Period, seed: int = 42) -> DataFrame:
    """Generate a complete daily table for every user and day of a bounded period.

    Each user has an autocorrelated latent state that is not in the output, which makes the lag
    features informative. The score is the fixed formula plus the latent state and some noise.
    """
    if not (period.start and period.end):
        raise DataError("generated days need a first and a last date")
    rng = _SeededRandom(seed)
    latent_state = col("spell")
    workday = col("workday")
    completion_logit = col("drive")

    def sample_measure(
        name: str, mean: Column, stddev: float, step: float
    ) -> dict[str, Column]:
        value = _round_to_step(mean + stddev * rng.normal(name), step)
        return {name: clip(value, *MEASURE_RANGES[name])}

    def sample_completed(planned: Column, name: str, step: float) -> dict[str, Column]:
        return {
            name: _round_to_step(
                planned / (1 + exp(0.4 * rng.normal(name) - completion_logit)), step
            )
        }

    shocks = (rng.normal("luck", lag_days) for lag_days in range(_LATENT_PERIOD_DAYS))
    study = col("planned_study_hours")
    deep_work = col("planned_deep_work_hours")
    other_work = col("planned_task_hours") - study - deep_work
    energy = col("energy_level")
    projections = [
        {
            "spell": total(shocks) / math.sqrt(_LATENT_PERIOD_DAYS),
            "workday": (~is_weekend("log_date")).cast("int"),
        },
        sample_measure(
            "sleep_hours", 7.7 - 0.5 * workday + 0.25 * latent_state, 0.8, 0.25
        )
        | sample_measure("planned_study_hours", 1 + 1.25 * workday, 0.9, 0.25)
        | sample_measure("planned_deep_work_hours", 0.75 + workday, 0.8, 0.25)
        | sample_measure("habits_planned", 3.5 + 2 * workday, 0.5, 1)
        | sample_measure("exercise_minutes", 15 + 5 * latent_state, 25, 5),
        sample_measure(
            "energy_level", col("sleep_hours") / 2 + 1.8 + 1.2 * latent_state, 1.2, 1
        )
        | sample_measure("interruptions", 2.5 + 2 * workday, 1.8, 1)
        | {
            "planned_task_hours": study
            + deep_work
            + _round_to_step(4 * rng.uniform("work"), 0.25)
        },
        sample_measure("mood_score", 4 + energy / 3 + latent_state / 2, 1.1, 1)
        | {
            "drive": 0.45 * energy
            + 0.3 * latent_state
            - 0.1 * col("interruptions")
            - 1.4
        },
        sample_completed(study, "study_hours", 0.25)
        | sample_completed(deep_work, "deep_work_hours", 0.25)
        | sample_completed(other_work, "other_hours", 0.25)
        | sample_completed(col("habits_planned"), "habits_completed", 1),
        {"completed_task_hours": expr("study_hours + deep_work_hours + other_hours")},
        {"points": raw_score() + 3 * latent_state + 4 * rng.normal(SCORE)},
        {SCORE: shown_score(col("points"))},
    ]
    dates = date_sequence(date_literal(period.start), date_literal(period.end))
    days_df = app_users.select("user_id", explode(dates).alias("log_date"))
    for projection in projections:
        days_df = days_df.withColumns(projection)
    # Materialize, as predicate pushdown through the projections would inline each many times over.
    return materialize(days_df.select(*DAY_KEY, *MEASURES))


def with_missing_values(days_df: DataFrame, seed: int = 42) -> DataFrame:
    """Set a small fraction of self-reported values and scores to null, completely at random."""
    rng = _SeededRandom(seed)
    return days_df.withColumns(
        {
            name: when(rng.uniform(f"{name} gap") >= rate, col(name))
            for name, rate in MISSING_RATES.items()
        }
    )


class _SeededRandom:
    """Deterministic random columns, keyed by seed, variable name, user and date."""

    def __init__(self, seed: int) -> None:
        self.seed = seed

    def uniform(self, name: str, lag_days: int = 0) -> Column:
        day = date_sub("log_date", lag_days)
        bits = shiftrightunsigned(
            xxhash64(lit(f"{self.seed} {name}"), "user_id", day), 12
        )
        return (bits + 0.5) / float(2**52)

    def normal(self, name: str, lag_days: int = 0) -> Column:
        radius = sqrt(-2 * log(self.uniform(f"{name} radius", lag_days)))
        return radius * cos(2 * math.pi * self.uniform(f"{name} angle", lag_days))


def _round_to_step(value: Column, step: float) -> Column:
    return floor(value / step + 0.5) * float(step)
