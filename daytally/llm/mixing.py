"""Sample sources to target mixture weights using hash thresholds, without sorting documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from daytally.errors import DataError
from daytally.llm.frames import broadcast_if_small, unique_column_name
from daytally.llm.texts import WORD_PATTERN
from daytally.operators.ordering import union_all, with_group_row_number
from daytally.session import create_small_df
from daytally.sources.scratch import write_scratch_table

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BUCKET_BITS = 12


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Weight sources by name. The ``None`` key matches documents with a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        records = ({"name": name, "weight": weight} for name, weight in weights.items())
        weights_df = create_small_df(
            sources.sparkSession, records, "name string, weight double"
        )
        joined = sources.join(weights_df, col("source").eqNullSafe(col("name")), "left")
        return joined.drop("name").fillna({"weight": float(default)})

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by name (code-point order, nulls last)."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_group_row_number(
            sources.withColumn("all", lit(0)),
            ["all"],
            [asc_nulls_last("source")],
            "rank",
        )
        cycle_index = ((col("rank") - 1) % len(cycle)).cast("int")
        weight = get(lit([float(weight) for weight in cycle]), cycle_index)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that gives the number of copies of each document under each budget.

    ``rules`` has one row per ``source`` and ``budget``. Every document of the source is sampled
    ``epochs`` times, plus once more if its hash is below ``threshold``.
    """

    sizes: DataFrame
    rules: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def allocation(self, budget: float) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, copies`` for each document."""
        joined = self._with_rule(self.sizes, budget, "rule")
        copies = _count_copies(col("rule"), col("draw"))
        sampled_size = (copies * col("size")).alias("taken")
        columns = ["doc_id", "size", "rule.source_size", "rule.target", sampled_size]
        return joined.select(*columns, "source", copies.alias("copies"))

    def sample(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy and all input columns."""
        rule_col = unique_column_name(docs, "rule")
        copy_col = unique_column_name(docs, "copy")
        repeats = array_repeat(
            lit(0), _count_copies(col(rule_col), _sampling_hash(self.seed)).cast("int")
        )
        joined = self._with_rule(docs, budget, rule_col)
        return joined.withColumn(copy_col, explode(repeats)).drop(rule_col, copy_col)

    def _with_rule(self, df: DataFrame, budget: float, rule_col: str) -> DataFrame:
        if budget not in self.budgets:
            raise DataError(
                f"the mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        rules = self.rules.filter(col("budget") == budget).select(
            struct("*").alias(rule_col)
        )
        same_source = col("source").eqNullSafe(col(rule_col)["source"])
        return df.join(broadcast_if_small(rules), same_source)


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Compute the hash thresholds that sample each ``source`` to its share of each budget.

    A budget is a multiple of the corpus size, measured in words unless ``size`` is given, and is
    split across sources by weight. Each source is capped at ``max_epochs`` times its own size, and
    the excess is redistributed by weight. Each source ends up within half a document of its target.
    All budgets use the same hash per document, so a smaller mix is a subset of every larger one.

    Null sources form their own group. A null text or size counts as 0, and sources with zero size
    or weight are not sampled. Rows with the same id and text have the same hash and are sampled
    together. Null ids are treated like any other id. Empty input yields empty output.
    """
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    if not budgets or budgets[0] < 0 or max_epochs <= 0:
        raise DataError(
            "a mix needs budgets of 0 or more and a positive number of epochs"
        )
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    doc_size = greatest(size.cast("long"), lit(0)).alias("size")
    sizes = write_scratch_table(
        docs.select("doc_id", "source", doc_size, _sampling_hash(seed).alias("draw"))
    )

    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = write_scratch_table(weights(totals))
    targets = union_all(
        _compute_capped_targets(sources, budget, max_epochs) for budget in budgets
    )
    target_size = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    targets = targets.withColumns(
        {
            "epochs": call_function("div", target_size, epoch_size),
            "need": target_size % epoch_size,
        }
    )
    thresholds = _find_hash_thresholds(sizes, targets.filter(col("need") > 0))
    same_rule = col("source").eqNullSafe(col("name")) & (col("budget") == col("level"))
    rules = targets.join(thresholds, same_rule, "left").fillna({"threshold": 0})
    return MixPlan(
        sizes, write_scratch_table(rules.drop("name", "level", "need")), budgets, seed
    )


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - _HASH_BITS)


def _count_copies(rule: Column, doc_hash: Column) -> Column:
    return rule["epochs"] + (doc_hash < rule["threshold"]).cast("long")


def _compute_capped_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute targets by raising the size per unit weight until uncapped sources fill the budget."""
    cap = col("source_size") * float(max_epochs)
    weight = greatest(col("weight").cast("double"), lit(0.0))
    rate, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * rate > cap
        total_size, num_capped, capped_size, uncapped_weight = sources.select(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        prev_num_capped = num_capped
        rate = max(
            rate, (budget * total_size - max_epochs * capped_size) / uncapped_weight
        )
    return sources.withColumns(
        {"budget": lit(budget), "target": least(cap, weight * rate)}
    )


def _find_hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold below which a source's total document size is closest to ``need``.

    Sizes are bucketed by the leading bits of the hash. Only the bucket where the running total
    exceeds ``need`` is refined by the next bits, until it contains a single hash.
    """
    rule_keys = ["name", "level"]
    boundary = targets.select(
        col("source").alias("name"),
        col("budget").alias("level"),
        "need",
        lit(0).cast("long").alias("bucket"),
    )
    running_total = F.sum("size").over(Window.partitionBy(*rule_keys).orderBy("bucket"))
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        in_boundary_bucket = col("source").eqNullSafe(col("name")) & (
            shiftright("draw", shift + _BUCKET_BITS) == col("bucket")
        )
        histogram = (
            sizes.filter(col("size") > 0)
            .join(
                broadcast_if_small(boundary.select(*rule_keys, "need", "bucket")),
                in_boundary_bucket,
            )
            .groupBy(*rule_keys, "need", shiftright("draw", shift).alias("bucket"))
            .agg(F.sum("size"), F.min("draw"), F.max("draw"))
            .toDF(*rule_keys, "need", "bucket", "size", "low", "high")
        )
        remaining = histogram.withColumn(
            "need", col("need") - running_total + col("size")
        )
        boundary = write_scratch_table(
            remaining.filter(col("need").between(0, col("size") - 1))
        )
        if boundary.filter(col("low") < col("high")).isEmpty():
            break
    include_boundary = (2 * col("need") >= col("size")).cast("long")
    return boundary.select(
        *rule_keys, (col("low") + include_boundary).alias("threshold")
    )
