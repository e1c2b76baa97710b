"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from daytally.errors import ModelError
from daytally.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    count_partitions,
    unique_column_name,
)
from daytally.llm.texts import (
    CHUNK_BYTES,
    TextBuffer,
    iter_text_chunks,
    configure_text_tasks,
    to_utf8_bytes,
)
from daytally.llm.toxicity_features import (
    FEATURES,
    SEED_INSULTS,
    STRENGTH_THRESHOLDS,
    Lexicon,
    dense_features,
    document_frequencies,
    toxicity_strength,
)
from daytally.operators.ordering import union_all
from daytally.session import run_jobs_concurrently, create_small_df
from daytally.sources.files import create_json, exists, read_json
from daytally.sources.scratch import write_scratch_table

THRESHOLD = 0.3
MAX_EXAMPLES = 50_000
LEXICON_TERMS = 50_000

_METADATA_FILE = "model.json"
_NUM_FOLDS = 3
_SEED_PRIOR_WEIGHT = 8
_EXAMPLES_PER_TASK = 100_000
_TERM_FREQUENCY_SCHEMA = "term string, toxic long, clean long"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, one tree ensemble per fold, and a calibrator from mean margin to probability."""

    lexicon: Lexicon
    ensembles: Sequence[GBTClassificationModel] = ()
    calibration: IsotonicRegressionModel | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Metadata is written last as a completion marker."""
        for fold, ensemble in enumerate(self.ensembles):
            ensemble.save(f"{path}/ensemble_{fold}")
        if self.calibration is not None:
            self.calibration.save(f"{path}/calibration")
        *columns, prior = self.lexicon
        metadata = {"lexicon": [column.tolist() for column in columns], "prior": prior}
        create_json(
            spark, f"{path}/{_METADATA_FILE}", metadata | {"folds": len(self.ensembles)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a saved model from a directory."""
        if not exists(spark, f"{path}/{_METADATA_FILE}"):
            raise ModelError(f"{path} holds no finished toxicity model")
        metadata = read_json(spark, f"{path}/{_METADATA_FILE}")
        terms, *counts = metadata["lexicon"]
        lexicon = Lexicon(
            pa.array(terms, pa.string()), *map(np.array, counts), metadata["prior"]
        )
        if not metadata["folds"]:
            return cls(lexicon)
        ensemble_paths = (
            f"{path}/ensemble_{fold}" for fold in range(metadata["folds"])
        )
        ensembles = run_jobs_concurrently(
            spark, GBTClassificationModel.load, ensemble_paths
        )
        return cls(
            lexicon, ensembles, IsotonicRegressionModel.load(f"{path}/calibration")
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the toxicity probability, per row without a shuffle.

        The score depends only on the text, which is not truncated. Null text is treated as empty
        and scores like any text with no toxicity signals. Duplicate rows and rows with a null id
        are preserved. Empty input produces empty output.
        """
        return self._with_score(docs.select("doc_id", "text"), "score").drop("text")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""
        score_col = unique_column_name(docs, "score")
        return (
            self._with_score(docs, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )

    def _with_score(self, docs: DataFrame, output_col: str) -> DataFrame:
        if self.calibration is None:
            return docs.withColumn(output_col, lit(self.lexicon.prior))
        features = _build_feature_vector(docs, self.lexicon, _to_valid_utf8())
        df = docs.select(struct("*").alias("row"), features)
        for fold, ensemble in enumerate(self.ensembles):
            df = _with_margin(df, ensemble, f"margin_{fold}")
        margins = [col(f"margin_{fold}") for fold in range(len(self.ensembles))]
        averaged = df.withColumn("margin", sum(margins) / len(margins))
        calibrated = self.calibration.transform(averaged)
        return calibrated.select("row.*", col("prediction").alias(output_col))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    lexicon_terms: int = LEXICON_TERMS,
    num_trees: int = 12,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents with a ``toxic`` label of 0 or 1.

    The lexicon is also learned: it holds the ``lexicon_terms`` words and stems most indicative of
    toxicity, in any language. The examples are split into folds. Each fold is scored by an ensemble
    trained on the other folds, and the calibrator is fitted on these out-of-fold scores.

    Null labels and labels with no matching document are ignored. Identical texts are deduplicated
    into one example, which is toxic if any of its labels is. If either class has fewer than two
    examples, the model scores every text as the fraction of toxic examples (0 if there are none).
    """
    doc_labels = (
        labels.filter(isnotnull("doc_id") & isnotnull("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max((col("toxic").cast("int") != 0).cast("int")).alias("label"))
    )
    doc_labels = broadcast_if_small(
        write_scratch_table(
            bounded_sample(write_scratch_table(doc_labels), max_examples)
        )
    )
    examples = write_scratch_table(
        docs.select("doc_id", _to_valid_utf8())
        .join(doc_labels, "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    num_examples, num_toxic = examples.select(
        count("*"), count_if(col("label") == 1)
    ).first()
    prior = num_toxic / max(num_examples, 1)
    if min(num_toxic, num_examples - num_toxic) < 2:
        return ToxicityModel(
            Lexicon(pa.array([], pa.string()), np.empty(0), np.empty(0), prior)
        )

    lexicon = _fit_lexicon(examples, prior, lexicon_terms)
    training_df = _assign_stratified_folds(
        examples, lexicon, count_partitions(num_examples, _EXAMPLES_PER_TASK)
    )

    def fit_excluding_fold(fold: int) -> GBTClassificationModel:
        classifier = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, maxBins=128, seed=fold
        )
        return classifier.fit(training_df.filter(col("fold") != fold))

    ensembles = run_jobs_concurrently(
        docs.sparkSession, fit_excluding_fold, range(_NUM_FOLDS)
    )
    out_of_fold_df = union_all(
        _with_margin(training_df.filter(col("fold") == fold), ensemble, "margin")
        for fold, ensemble in enumerate(ensembles)
    )
    return ToxicityModel(
        lexicon, ensembles, IsotonicRegression(featuresCol="margin").fit(out_of_fold_df)
    )


def _to_valid_utf8() -> Column:
    return to_utf8_bytes(make_valid_utf8("text"))


def _fit_lexicon(examples: DataFrame, prior: float, max_terms: int) -> Lexicon:
    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, values in iter_text_chunks(batches, 2 * CHUNK_BYTES):
            yield document_frequencies(TextBuffer(values), chunk["label"].to_numpy())

    seed_rows = (
        {"term": word, "toxic": _SEED_PRIOR_WEIGHT, "clean": 0} for word in SEED_INSULTS
    )
    # Training features use leave-one-out counts, so keep any term that would qualify with one
    # clean example left out.
    max_strength = toxicity_strength(
        col("toxic"), greatest(col("clean") - 1, lit(0)), prior
    )
    configure_text_tasks(examples.sparkSession)
    top_terms = (
        examples.mapInArrow(count_terms, _TERM_FREQUENCY_SCHEMA)
        .union(
            create_small_df(examples.sparkSession, seed_rows, _TERM_FREQUENCY_SCHEMA)
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(max_strength >= STRENGTH_THRESHOLDS[0])
        .orderBy(max_strength.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    counts = (top_terms[name].to_numpy() for name in ("toxic", "clean"))
    return Lexicon(top_terms["term"].combine_chunks(), *counts, prior)


def _build_feature_vector(
    df: DataFrame, lexicon: Lexicon, text: Column, label: Column | None = None
) -> Column:
    broadcast_lexicon = df.sparkSession.sparkContext.broadcast(tuple(lexicon))
    has_labels = label is not None

    def extract_features(texts: pa.Array, labels: pa.Array) -> pa.Array:
        feature_chunks = [np.empty((0, len(FEATURES)))]
        for chunk, values in iter_text_chunks(
            [pa.record_batch({"text": texts, "label": labels})]
        ):
            chunk_labels = chunk["label"].to_numpy() if has_labels else None
            feature_chunks.append(
                dense_features(
                    TextBuffer(values), Lexicon(*broadcast_lexicon.value), chunk_labels
                )
            )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(offsets, np.concatenate(feature_chunks).ravel())

    configure_text_tasks(df.sparkSession)
    feature_array = arrow_udf(extract_features, "array<double>")(
        text, label if has_labels else lit(0)
    )
    return array_to_vector(feature_array).alias("features")


def _assign_stratified_folds(
    examples: DataFrame, lexicon: Lexicon, num_partitions: int
) -> DataFrame:
    """Compute features and assign folds in deterministic round-robin order, stratified by label."""
    features = _build_feature_vector(examples, lexicon, col("text"), col("label"))
    return write_scratch_table(
        examples.select(xxhash64("text").alias("draw"), "label", features)
        .repartition(num_partitions, "draw")
        .coalesce(num_partitions)
        .sortWithinPartitions("label", "draw")
        .withColumn("fold", monotonically_increasing_id() % _NUM_FOLDS)
    )


def _with_margin(
    df: DataFrame, ensemble: GBTClassificationModel, output_col: str
) -> DataFrame:
    margin = vector_to_array("rawPrediction")[1].alias(output_col)
    return ensemble.transform(df).select(*df.columns, margin)
