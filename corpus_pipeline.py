"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last
preserve the document schema. Every stage treats null text as empty, and an empty input produces an
empty output.

Usage: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from daytally.llm.exact_dedup import drop_exact_duplicates
from daytally.llm.queries import (
    MIX_BUDGET,
    read_table,
    train_toxicity_model,
    plan_training_mix,
    pack_training_documents,
)
from daytally.llm.simhash import drop_simhash_duplicates
from daytally.session import build_session, create_small_df
from daytally.sources.scratch import scratch_scope, write_scratch_table
from daytally.sources.store import Store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical or differs only in whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_simhash_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source meets its target."""
    return plan_training_mix(docs).sample(docs, MIX_BUDGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. A document sampled twice is packed twice."""
    return pack_training_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to a scratch table."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Publish each stage as a store table and return its input and output row counts.

    An interrupted run resumes after the last completed stage, unless a document or label file has
    changed since. A stage's scratch tables are removed as soon as it is published.
    """
    store = Store(spark, output)
    fingerprint = _input_fingerprint(spark, sf_dir)
    docs, report = read_table(spark, sf_dir), []
    for name, stage in STAGES:
        if store.properties.get(name) != fingerprint:
            with scratch_scope(spark):
                store.publish({name: stage(spark, docs, sf_dir)}, **{name: fingerprint})
        report.append(
            {"stage": name, "rows_in": docs.count(), "rows_out": store[name].count()}
        )
        docs = store[name]
    return create_small_df(spark, report, "stage string, rows_in long, rows_out long")


def main(arguments: Sequence[str] | None = None) -> None:
    """Publish all stages for a corpus and show the row count report."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder to publish the stages in")
    options = parser.parse_args(arguments)
    publish(build_session(), options.corpus, options.output).show()


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> int:
    """Hash the paths, sizes and modification times of the input files."""
    file_hash = xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    documents, labels = (
        read_table(spark, sf_dir, name).select(file_hash.alias("file"))
        for name in ("documents", "labels")
    )
    return documents.union(labels).distinct().select(bit_xor("file")).first()[0] or 0


if __name__ == "__main__":
    main()
