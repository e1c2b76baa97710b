"""Corpus operators with production settings, each taking a Spark session and a corpus folder.

The folder contains ``documents.parquet``. Some queries also need ``labels`` or ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from daytally.llm.exact_dedup import exact_duplicates
from daytally.llm.language_model import fit_language_model
from daytally.llm.mixing import MixPlan, cyclic_weights, plan_mix
from daytally.llm.neighbours import find_nearest_neighbours
from daytally.llm.packing import pack_documents
from daytally.llm.secret_scan import (
    PATTERNS,
    TAGGER_KIND,
    fit_secret_tagger,
    scan_secrets,
)
from daytally.llm.simhash import simhash_duplicates
from daytally.llm.suffix_dedup import remove_duplicate_substrings
from daytally.llm.token_counts import count_tokens
from daytally.llm.tokenizing import resolve_tokenizer_path
from daytally.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, folder),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizers),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in the training mix, with its source's target."""
    return plan_training_mix(read_table(spark, folder)).allocation(MIX_BUDGET)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 80% of the corpus."""
    docs = read_table(spark, folder)
    is_held_out = _is_in_fold(1, of=5)
    model = fit_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    return simhash_duplicates(read_table(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return exact_duplicates(read_table(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate substring statistics per document and a hash of the deduplicated text."""
    return remove_duplicate_substrings(read_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest neighbours of every 20th embedding, searching all embeddings."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_nearest_neighbours(queries, embeddings, NUM_NEIGHBOURS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with counts and a hash of the regex matches."""
    docs = read_table(spark, folder)

    def count_spans(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(formatted, ",")

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != TAGGER_KIND)
    return scan_secrets(docs, fit_secret_tagger(docs), whole_matches=True).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_training_documents(
        read_table(spark, folder), tokenizers, with_ids=False
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it would be rejected."""
    return (
        train_toxicity_model(spark, folder)
        .score(read_table(spark, folder))
        .select(
            "doc_id",
            _is_in_fold(2, of=4).alias("held_out"),
            "score",
            (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        )
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on 75% of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_in_fold(2, of=4))
    return fit_toxicity(read_table(spark, folder), train_labels)


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a training mix of 1.5 times the corpus size, using each document at most twice."""
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS), [MIX_BUDGET], MAX_EPOCHS)


def pack_training_documents(
    docs: DataFrame, tokenizers: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Pack documents into training sequences, adding a checksum of each chunk's token ids."""
    content_columns = [crc32("ids").alias("ids_crc32"), *(["ids"] if with_ids else [])]
    return pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizers),
        content=content_columns,
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
