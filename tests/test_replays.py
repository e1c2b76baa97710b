"""Tests that jobs with interdependent commands match a sequential reference implementation."""

from __future__ import annotations

import random

import pytest
from daytally.queries import streams
from tests.support.one_by_one import ReferenceTracker, build_block
from tests.support.rows import assert_same_rows


def apply_all_commands(folder):
    tracker = ReferenceTracker(folder)
    for kind in ("habit", "block", "day"):
        tracker.apply(kind, known_users_only=True)
    return tracker


def expected_block_decisions(folder, order):
    tracker, decisions = ReferenceTracker(folder), []
    for command in tracker.commands("block", "add", order=order):
        block, outcome = {}, "invalid"
        if command["valid"]:
            block = build_block(command)
            conflicts = [
                f"overlaps_{origin}" for origin, _ in tracker.in_the_way(block)
            ]
            outcome = max(conflicts, default="accepted")
            tracker.block_command(command)
        time_slot = {
            name: block.get(name) for name in ("log_date", "start_time", "end_time")
        }
        ids = {name: command[name] for name in ("command_id", "user_id")}
        decisions.append((ids | {"outcome": outcome}, time_slot))
    return decisions


def test_streamed_admission_follows_arrival_order(spark, export):
    expected = [
        decision for decision, _ in expected_block_decisions(export, "received_at")
    ]
    assert_same_rows(streams.stream_block_admission(spark, export), expected)
