"""Tests for publishing, compacting and reading store versions."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from daytally import StoreError
from daytally.sources import store as store_module
from daytally.sources.store import Append, OverwritePartitioned, Store, Upsert
from tests.support.rows import read_table, to_sorted_tuples


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def numbers(spark, *values, deleted=()):
    """Build a key-value DataFrame from two-digit integers, where ``12`` encodes key 1 and value 2."""
    values_sql = ", ".join(
        f"({v // 10}, {v % 10}, {v in deleted})" for v in (*values, *deleted)
    )
    df = spark.sql(f"FROM VALUES {values_sql} AS t(key, value, deleted)")
    return df if deleted else df.drop("deleted")


def test_changes_apply_in_order_and_old_versions_stay_readable(spark, store):
    store.publish({"t": numbers(spark, 11, 21, 31)}, note="first")
    store.publish({"t": Upsert(numbers(spark, 12, 42, deleted=[20]), ["key"])})
    store.publish({"t": Upsert(numbers(spark, 13, deleted=[40]), ["key"])})
    store.publish({"t": Append(numbers(spark, 24))})

    assert to_sorted_tuples(Store(spark, store.folder)["t"]) == [(1, 3), (2, 4), (3, 1)]
    assert to_sorted_tuples(Store(spark, store.folder, version=2)["t"]) == [
        (1, 2),
        (3, 1),
        (4, 2),
    ]
    assert store.properties == {"note": "first"}


def test_exceeding_max_change_sets_triggers_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    for value in (11, 22, 13):
        store.publish({"t": Upsert(numbers(spark, value), ["key"])})

    assert to_sorted_tuples(store["t"]) == [(1, 3), (2, 2)]
    assert len({file.rpartition("/")[0] for file in store["t"].inputFiles()}) == 1


def test_compaction_preserves_rows_and_removes_join_on_read(spark, store, capsys):
    store.publish({"numbers": spark.range(3).selectExpr("id", "'old' as age")})
    store.publish(
        {"numbers": Upsert(spark.range(2, 4).selectExpr("id", "'new' as age"), ["id"])}
    )

    store.compact()
    store.compact()

    assert store.version == 3
    assert to_sorted_tuples(store["numbers"]) == [
        (0, "old"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]
    store["numbers"].explain()
    assert "Join" not in capsys.readouterr().out


def days(spark, start_date, num_days, value):
    return spark.range(num_days).selectExpr(
        f"date '{start_date}' + int(id) as log_date", f"{value} as n"
    )


def test_compaction_rewrites_only_the_affected_month_partition(spark, store):
    store.publish({"t": OverwritePartitioned(days(spark, "2026-01-01", 90, 0))})
    files_before = set(store["t"].inputFiles())
    store.publish({"t": Upsert(days(spark, "2026-02-10", 1, 1), ["log_date"])})

    store.compact()

    files_after = set(store["t"].inputFiles())
    assert files_before & files_after and all(
        "=2026-02/" in file for file in files_before ^ files_after
    )
    assert to_sorted_tuples(store["t"].groupBy("n").count()) == [(0, 89), (1, 1)]
    unused = store.unused_folders()
    assert len(unused) == 2 and not any(
        folder in file for folder in unused for file in files_after
    )
    assert store.unused_folders(keep_versions=2) == []


def test_accumulated_appends_are_compacted_only_once(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 1)
    for value in (11, 21, 31, 41):
        store.publish({"t": Append(numbers(spark, value))})

    assert set(store.at(2)["t"].inputFiles()) < set(store["t"].inputFiles())
    assert to_sorted_tuples(store["t"], "key") == [(1,), (2,), (3,), (4,)]


def test_change_feed_is_available_until_table_is_overwritten(spark, store):
    store.publish(
        {
            "t": numbers(spark, 11, 21),
            "quiet": OverwritePartitioned(days(spark, "2026-01-01", 0, 0)),
        }
    )
    store.publish({"t": Upsert(numbers(spark, 12, deleted=[20]), ["key"])})
    store.compact()
    store.publish({"t": Append(numbers(spark, 33))})

    changes = store.changes_since(1, ["t", "quiet"])

    assert (to_sorted_tuples(changes["t"]), to_sorted_tuples(changes["quiet"])) == (
        [(1, 2), (2, 0), (3, 3)],
        [],
    )
    store.publish({"t": numbers(spark, 55)})
    assert store.changes_since(1, ["t"]) is None


def test_publish_is_atomic_when_a_write_fails(spark, store):
    store.publish({"a": numbers(spark, 11), "b": numbers(spark, 11)})
    failing_df = spark.range(1).select(raise_error("stopped").cast("int").alias("key"))

    with pytest.raises(PySparkException, match="stopped"):
        store.publish({"a": numbers(spark, 22), "b": failing_df})

    reopened = Store(spark, store.folder)
    assert (
        to_sorted_tuples(reopened["a"]) == to_sorted_tuples(reopened["b"]) == [(1, 1)]
    )


def test_concurrent_publish_from_stale_version_is_rejected(spark, store):
    concurrent_store = Store(spark, store.folder)
    store.publish({"t": numbers(spark, 11)})

    with pytest.raises(StoreError, match="another job"):
        concurrent_store.publish({"t": numbers(spark, 22)})
    assert to_sorted_tuples(Store(spark, store.folder)["t"]) == [(1, 1)]


def test_newer_schema_version_is_rejected(spark, tmp_path):
    (tmp_path / "versions").mkdir()
    (tmp_path / "versions" / "00000001.json").write_text(
        json.dumps({"schema_version": 99})
    )
    with pytest.raises(StoreError, match="schema version 99"):
        Store(spark, str(tmp_path))
