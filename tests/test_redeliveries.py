"""Tests for deduplicating redelivered commands in a feed."""

from __future__ import annotations

from collections import Counter

from daytally.commands.checks import deduplicate_feed


def test_deduplicates_redelivered_commands_with_single_sort(spark, capsys):
    commands = [(1, "add"), (2, None), (None, "edit"), (3, "add")]
    feed_df = spark.createDataFrame(
        commands + commands[:3] * 2, "command_id bigint, verb string"
    )

    deduplicated_df = deduplicate_feed(feed_df)

    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1 and "SortAggregate" not in plan
    assert deduplicated_df.schema == feed_df.schema
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(commands)
