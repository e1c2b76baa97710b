"""Check column expressions and order-dependent operators against plain Python equivalents."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit
from pytest import approx
from daytally.functions import clock, numeric, schedule, text
from daytally.measures import SCHEDULES
from daytally.models.preprocessing import fit_preprocessing
from daytally.models.splits import Timeline
from daytally.operators.components import connected_components
from daytally.operators.ordering import with_group_row_number, with_sequential_id
from daytally.session import create_small_df
from tests.support.rows import days_ago, records, to_sorted_tuples


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_small_df(
        spark, ({"value": value} for value in values), f"value {data_type}"
    )
    return [
        row["result"] for row in records(df.select(column_fn("value").alias("result")))
    ]


def test_parse_date_accepts_only_complete_valid_dates(spark):
    cases = {
        "2026-9-5": date(2026, 9, 5),
        "\N{NO-BREAK SPACE}2024-02-29\n": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            ["2026-02-29", "2026-09", "26-09-05", "2026-09-05 x", "2026-0-1", None]
        ),
    }
    assert evaluate(spark, text.parse_date, cases) == list(cases.values())


def test_parse_minute_accepts_only_valid_times_of_day(spark):
    cases = {
        "0:0": 0,
        " 4:5\t": 245,
        "23:59": 1439,
        **dict.fromkeys(["24:00", "7:60", "7", ""]),
    }
    assert evaluate(spark, text.parse_minute, cases) == list(cases.values())


def test_significant_digits_rounds_exact_binary_value(spark):
    rng = random.Random(0)
    ties = [
        float(f"{rng.randint(1000, 9999)}5e{rng.randint(-20, 9)}") for _ in range(5_000)
    ]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randint(-9, 9) for _ in range(5_000)
    ]
    values = [
        0.0,
        100.25,
        100.45,
        999.95,
        9999.5,
        12345.0,
        1000.0,
        0.001,
        *ties,
        *random_values,
    ]

    round_to_four_digits = partial(numeric.significant_digits, digits=4)
    [rounded] = evaluate(
        spark, round_to_four_digits, [[None, *values]], "array<double>"
    )

    assert rounded == [None, *(float(f"{value:.4g}") for value in values)]


def test_schedule_arithmetic_matches_day_by_day_iteration(spark):
    rng, epoch = random.Random(0), date(1970, 1, 1)
    cases = [
        {
            name: epoch + timedelta(rng.randint(-30, 30))
            for name in ("start_date", "first", "last")
        }
        | {"schedule": rng.choice(SCHEDULES)}
        for _ in range(1_000)
    ]
    df = create_small_df(
        spark, cases, "start_date date, first date, last date, schedule string"
    )
    derived_columns = {
        "count": schedule.count_scheduled_days("first", "last"),
        "next": schedule.next_scheduled_day("last"),
    }
    weekdays_by_schedule = {
        "daily": range(7),
        "weekdays": range(5),
        "weekends": range(5, 7),
    }
    for row in records(df.withColumns(derived_columns)):
        days = (row["start_date"] + timedelta(n) for n in range(80))
        scheduled_days = [
            day
            for day in days
            if day.weekday() in weekdays_by_schedule[row["schedule"]]
        ]
        assert row["count"] == sum(
            row["first"] <= day <= row["last"] for day in scheduled_days
        )
        assert row["next"] == min(day for day in scheduled_days if day > row["last"])


def test_bitmap_overlap_matches_set_intersection(spark):
    boundaries = [0, 1, 63, 64, 65, 127, 128, 600, 1408, 1438, 1439]
    booked_intervals = [(1, 64), (64, 65), (128, 600), (1438, 1439)]
    booked_minutes = {
        minute for start, end in booked_intervals for minute in range(start, end)
    }

    def create_intervals_df(pairs):
        rows = (
            {"day": 1, "start_minute": start, "end_minute": end} for start, end in pairs
        )
        return create_small_df(spark, rows, "day int, start_minute int, end_minute int")

    bitmap_df = (
        create_intervals_df(booked_intervals)
        .groupBy("day")
        .agg(clock.booked_minutes_bitmap().alias("booked"))
    )
    candidates_df = create_intervals_df(
        (a, b) for a in boundaries for b in boundaries if a < b
    ).join(bitmap_df, "day")
    actual = to_sorted_tuples(
        candidates_df, "start_minute", "end_minute", clock.overlaps_booked("booked")
    )
    for start, end, overlaps in actual:
        assert overlaps == bool(booked_minutes & set(range(start, end)))


def test_minutes_to_hours_rounds_to_four_decimals(spark):
    minutes_df = spark.range(20_000).union(spark.range(10**11, 10**11 + 2_000))
    assert minutes_df.filter(
        clock.minutes_to_hours("id") != F.round(col("id") / 60, 4)
    ).isEmpty()


def test_sequential_ids_are_contiguous_across_uneven_and_empty_partitions(spark):
    condition = expr("id between 200 and 300 or id > 700 and id % 50 = 0")
    numbered_df, count = with_sequential_id(
        spark.range(1_000, numPartitions=7), condition, "serial"
    )

    assert count == 106
    assert to_sorted_tuples(numbered_df.filter(condition), "serial") == [
        (i,) for i in range(1, 107)
    ]
    assert to_sorted_tuples(numbered_df.filter(~condition), "serial") == [(None,)] * 894


def test_row_numbers_are_contiguous_across_partitions_of_skewed_group(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5_000).withColumn("group", greatest(col("id") % 10, lit(7)))

    group_counts = Counter()
    for _, group, row_number in to_sorted_tuples(
        with_group_row_number(df, ["group"], ["id"], "position")
    ):
        group_counts[group] += 1
        assert row_number == group_counts[group]


def test_connected_components_handles_long_chains(spark):
    edges_df = spark.range(600).selectExpr("id as node", "id + 3 as neighbour")
    assert to_sorted_tuples(connected_components(edges_df)) == [
        (node, node % 3) for node in range(3, 603)
    ]


@pytest.mark.parametrize("size", [1, 2, 7, 500, 501])
def test_medians_are_exact_for_every_period(spark, size):
    rng = random.Random(size)
    generators = {
        "spread": lambda: rng.uniform(0, 100),
        "crowded": lambda: rng.uniform(0.5, 0.501),
        "repeated": lambda: rng.choice([None, 1.0, 2.0, 2.0, 9.0]),
        "constant": lambda: 0.1,
        "absent": lambda: None,
    }
    days = [
        {
            "log_date": days_ago(size - n),
            **{name: generate() for name, generate in generators.items()},
        }
        for n in range(size)
    ]
    df = create_small_df(
        spark, days, f"log_date date, {' double, '.join(generators)} double"
    )
    cutoffs = [size, (size + 1) // 2]

    fitted = fit_preprocessing(
        df, list(generators), [Timeline.of(df)[:cutoff] for cutoff in cutoffs]
    )

    for cutoff, preprocessing in zip(cutoffs, fitted):
        for name in generators:
            non_null = [day[name] for day in days[:cutoff] if day[name] is not None]
            if not non_null:
                assert name not in preprocessing.statistics
                continue
            actual = preprocessing.statistics[name]
            median = statistics.median(non_null)
            imputed = non_null + [median] * (cutoff - len(non_null))
            assert actual.median == median
            assert actual.mean == approx(statistics.fmean(imputed))
            assert actual.scale == approx(statistics.pstdev(imputed) or 1)


def test_connected_components_maps_nodes_to_minimum_id_across_partitions(
    spark, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = [step * 37 % 61 - 30 for step in range(1, 25)]
    leaves = range(100, 400)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in leaves), (7_000, 7_000)]

    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )

    groups = [sorted(chain), [*leaves, 900]]
    assert to_sorted_tuples(components_df) == [
        (node, group[0]) for group in groups for node in group[1:]
    ]
