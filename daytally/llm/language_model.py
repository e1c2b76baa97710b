"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for scoring texts.

Counting takes one shuffle per order. The highest-order n-grams are counted from the corpus. Each
shard writes its aggregated counts and emits two records per n-gram for the next lower order: a
continuation count for its suffix, and its contribution to the statistics of its context. Records
are hash-partitioned and pre-aggregated map-side, so frequent words do not cause skew. Above roughly
a thousand shards the shuffle takes multiple hops, as described in ``count_blocks``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daytally.errors import DataError, ModelError
from daytally.llm.count_blocks import (
    BLOCK_SCHEMA,
    group_by_shard,
    partition_ngrams,
    merge_shard_blocks,
    hash_ngrams,
    plan_shuffle_hops,
    encode_blocks,
    sum_counts_by_hash,
    decode_blocks,
)
from daytally.llm.frames import count_partitions
from daytally.llm.hash_arrays import (
    ShardedHashTable,
    get_shard_ids,
    argsort_keys,
    write_shard,
)
from daytally.llm.hashing import hash_spans
from daytally.llm.shared_files import distribute_folder, resolve_local_folder, new_file
from daytally.llm.texts import (
    TextBuffer,
    iter_text_chunks,
    map_texts,
    concat_ranges,
    segment_sums,
    to_utf8_bytes,
)
from daytally.session import register_pickle_by_value
from daytally.sources.files import (
    create_json,
    exists,
    list_names,
    make_folder,
    qualify_path,
    read_json,
)
from daytally.sources.scratch import new_scratch_path

ORDER = 3
RECORDS_PER_SHARD = 1 << 20

_UNKNOWN, _BEGIN, _END, _FIRST_WORD = range(4)
_BYTES_PER_WORD_COUNT = 32
_COUNT_CHUNK_BYTES = 4 << 20
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the metadata needed to read the count tables stored in ``folder``.

    The ``words`` table maps a word to its id and count. The ``1-grams`` and higher tables map word
    ids to a count. Below the highest order this is a continuation count, followed by the n-gram's
    context statistics: the total count of its extensions, and how many have a count of 1, 2 and 3+.
    """

    folder: str
    label: str
    word_shard_bits: int
    gram_shard_bits: int
    documents: int
    tokens: int
    distinct_tokens: int
    empty_context: Sequence[int]
    discounts: Sequence[Sequence[float]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a fitted model from ``folder``."""
        if not exists(spark, f"{folder}/{_METADATA_FILE}"):
            raise ModelError(f"{folder} holds no finished language model")
        metadata = read_json(spark, f"{folder}/{_METADATA_FILE}")
        return cls(**metadata | {"folder": qualify_path(spark, folder)})

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document without a shuffle.

        Returns ``doc_id, n_tokens, n_known, base_score, score, perplexity``. ``score`` is the log10
        probability of the words and the end token. ``base_score`` is the same under a unigram model
        with add-0.5 smoothing. A null or blank text is scored as the end token alone. Duplicate
        rows and null ids are preserved. Empty input yields empty output.
        """
        tables = _TablePaths(self.folder, self.label)
        for table in (
            "words",
            *(f"{n}-grams" for n, _ in enumerate(self.discounts, 1)),
        ):
            tables.check_whole(docs.sparkSession, table)
            distribute_folder(docs.sparkSession, tables.path(table))
        scorer_cache: list[_Scorer] = []

        def score_texts(values: list[bytes]) -> list[np.ndarray]:
            if not scorer_cache:
                scorer_cache.append(_Scorer(self))
            return scorer_cache[0].measure(values)

        score_schema = "n_tokens long, n_known long, base_score double, score double"
        scored = map_texts(docs, score_texts, score_schema)
        return scored.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )


def fit_language_model(
    docs: DataFrame,
    order: int = ORDER,
    folder: str | None = None,
    records_per_shard: int = RECORDS_PER_SHARD,
) -> LanguageModel:
    """Fit a model on ``text`` and write it to a new ``folder``, by default a scratch folder.

    Texts are split on ASCII whitespace, with A to Z lowercased. Each text is padded with begin
    tokens and terminated by an end token. Null texts are treated as empty, and duplicate rows are
    all counted. No n-grams are pruned. With empty input, all tokens are unknown and all scores 0.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder or new_scratch_path(spark, "language-model"))
    if order < 1 or exists(spark, folder):
        raise DataError(
            "a language model needs an order of 1 or more, and a folder that is new"
        )
    texts = docs.select(to_utf8_bytes())
    num_docs, total_bytes = texts.select(F.count("*"), F.sum(F.length("text"))).first()
    register_pickle_by_value()

    tables = _TablePaths(folder, uuid.uuid4().hex)
    word_bits = _shard_bits(total_bytes, records_per_shard * _BYTES_PER_WORD_COUNT)
    _materialise(_count_words(texts, tables, word_bits))
    word_summary = tables.finish(spark, "words")
    distribute_folder(spark, tables.path("words"))
    num_tokens = word_summary.total + num_docs

    ngram_bits = _shard_bits(num_tokens, records_per_shard)
    blocks = _count_highest_order_ngrams(texts, tables, order, word_bits, ngram_bits)
    for length in range(order, 0, -1):
        blocks = _write_ngrams(blocks, tables, length, ngram_bits)
    _materialise(blocks)

    ngram_summaries = [
        tables.finish(spark, f"{length}-grams") for length in range(1, order + 1)
    ]
    entries, total, n1, n2, *_ = ngram_summaries[0]
    model = LanguageModel(
        folder=folder,
        label=tables.label,
        word_shard_bits=word_bits,
        gram_shard_bits=ngram_bits,
        documents=num_docs,
        tokens=num_tokens,
        distinct_tokens=word_summary.entries + (num_docs > 0),
        empty_context=[total, n1, n2, entries - n1 - n2],
        discounts=[estimate_discounts(summary[2:]) for summary in ngram_summaries],
    )
    create_json(spark, f"{folder}/{_METADATA_FILE}", asdict(model))
    return model


def estimate_discounts(count_freqs: Sequence[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the frequencies of counts 1 to 4."""
    if all(count_freqs):
        ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
        discounts = [
            n - (n + 1) * ratio * count_freqs[n] / count_freqs[n - 1] for n in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(_FALLBACK_DISCOUNTS)


def _shard_bits(total_size: int | None, shard_size: int) -> int:
    return (count_partitions(total_size, shard_size) - 1).bit_length()


def _materialise(blocks: DataFrame) -> None:
    blocks.write.format("noop").mode("append").save()


class _TablePaths(NamedTuple):
    """The locations of a model's tables. Table names include a label unique to the model."""

    folder: str
    label: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.{self.label}"

    def open(self, table: str, shard_bits: int, num_columns: int) -> ShardedHashTable:
        return ShardedHashTable(
            resolve_local_folder(self.path(table)), shard_bits, num_columns
        )

    def summarise(self, table: str, shard: int, counts: np.ndarray) -> None:
        stats = [
            len(counts),
            counts.sum(),
            *((counts == n).sum() for n in (1, 2, 3, 4)),
        ]
        with new_file(f"{self.folder}/summaries/{table}/{shard}.json") as sink:
            sink.write(json.dumps(_CountSummary(*map(int, stats))._asdict()).encode())

    def check_whole(self, spark: SparkSession, table: str) -> None:
        """Raise if a shard is missing, since its entries would silently be treated as unseen."""
        folders = f"{self.folder}/summaries/{table}", self.path(table)
        expected, actual = (
            {name.split(".")[0] for name in list_names(spark, f)} for f in folders
        )
        if missing := [shard for shard in expected - actual if shard.isdigit()]:
            raise ModelError(f"{self.path(table)} lacks {len(missing)} of its shards")

    def finish(self, spark: SparkSession, table: str) -> _CountSummary:
        """Aggregate a table's shard summaries. An empty table is stored as an empty folder."""
        summary_folder = f"{self.folder}/summaries/{table}"
        for folder in (self.path(table), summary_folder):
            make_folder(spark, folder)
        schema = ", ".join(f"{name} long" for name in _CountSummary._fields)
        totals = spark.read.schema(schema).json(summary_folder).groupBy().sum().first()
        return _CountSummary(*(total or 0 for total in totals))


class _CountSummary(NamedTuple):
    entries: int
    total: int
    once: int
    twice: int
    thrice: int
    four_times: int


def _hash_words(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the offsets delimiting each text's words."""
    texts = TextBuffer([value.lower() for value in values])
    starts, ends = texts.words()
    return hash_spans(texts, starts, ends), texts.bounds(starts)


def _pad_word_ids(
    word_ids: np.ndarray, bounds: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Add begin and end tokens to each text; return the ids and the non-begin token positions."""
    sizes = np.diff(bounds)
    starts = bounds[:-1] + order * np.arange(len(sizes)) + order - 1
    ids = np.full(len(word_ids) + order * len(sizes), _BEGIN, np.uint64)
    ids[concat_ranges(starts, sizes)] = word_ids
    ids[starts + sizes] = _END
    return ids, concat_ranges(starts, sizes + 1)


def _count_words(texts: DataFrame, tables: _TablePaths, shard_bits: int) -> DataFrame:
    """Write each word's id and count. Within a shard, more frequent words get lower ids."""
    first_hop = plan_shuffle_hops(shard_bits)[0]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values in iter_text_chunks(batches, 2 * _COUNT_CHUNK_BYTES):
            hashes, counts = np.unique(_hash_words(values)[0], return_counts=True)
            yield encode_blocks(
                [hashes, counts.view(np.uint64)], get_shard_ids(hashes, first_hop)
            )

    def repartition(records: np.ndarray, hop_bits: int) -> pa.RecordBatch:
        hashes, counts = _sum_word_counts(*records)
        return encode_blocks([hashes, counts], get_shard_ids(hashes, hop_bits))

    def save_shard(blocks: pa.Table) -> pa.Table:
        shard = blocks["shard"][0].as_py()
        hashes, counts = _sum_word_counts(*decode_blocks(blocks))
        ids = np.empty(len(hashes), np.uint64)
        by_frequency = np.argsort(~counts, kind="stable")
        ids[by_frequency] = (np.arange(len(hashes)) << shard_bits) + shard + _FIRST_WORD
        write_shard(
            tables.path("words"), shard_bits, hashes, [ids, counts], compact=False
        )
        tables.summarise("words", shard, counts)
        return blocks.slice(0, 0)

    counts_df = texts.mapInArrow(count_partition, BLOCK_SCHEMA)
    return group_by_shard(counts_df, shard_bits, repartition).applyInArrow(
        save_shard, BLOCK_SCHEMA
    )


def _sum_word_counts(
    hashes: np.ndarray, partial_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, _, (counts,) = sum_counts_by_hash(
        [], [partial_counts], argsort_keys(hashes), hashes
    )
    return unique_hashes, counts


def _count_highest_order_ngrams(
    texts: DataFrame, tables: _TablePaths, order: int, word_bits: int, ngram_bits: int
) -> DataFrame:
    first_hop = plan_shuffle_hops(ngram_bits)[0]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = tables.open("words", word_bits, 2)
        for _, values in iter_text_chunks(batches, _COUNT_CHUNK_BYTES):
            hashes, bounds = _hash_words(values)
            ids, positions = _pad_word_ids(vocabulary.get(hashes)[0], bounds, order)
            ngrams = [ids[positions - lag] for lag in reversed(range(order))]
            yield partition_ngrams(
                ngrams, [np.ones(len(positions), np.uint8)], ngram_bits, first_hop
            )

    return texts.mapInArrow(count_partition, BLOCK_SCHEMA)


def _write_ngrams(
    blocks_df: DataFrame, tables: _TablePaths, length: int, shard_bits: int
) -> DataFrame:
    """Write the n-gram shards of one order and return the count blocks for the next lower order."""
    first_hop = plan_shuffle_hops(shard_bits)[0]

    def repartition(records: np.ndarray, hop_bits: int) -> pa.RecordBatch:
        return partition_ngrams(
            records[:length], records[length:], shard_bits, hop_bits
        )

    def save_shard(blocks: pa.Table) -> pa.Table:
        hashes, ids, stats = merge_shard_blocks(blocks, length, shard_bits)
        table, has_count = f"{length}-grams", stats[0] > 0
        write_shard(tables.path(table), shard_bits, hashes, stats, compact=True)
        ids, counts = [column[has_count] for column in ids], stats[0][has_count]
        tables.summarise(table, blocks["shard"][0].as_py(), counts)
        if length == 1:
            return blocks.slice(0, 0)
        zeros = np.zeros(len(counts), bool)
        context_stats = [zeros, counts, counts == 1, counts == 2, counts > 2]
        suffixes = partition_ngrams(
            ids[1:], [~zeros, zeros, zeros, zeros, zeros], shard_bits, first_hop
        )
        contexts = partition_ngrams(ids[:-1], context_stats, shard_bits, first_hop)
        return pa.Table.from_batches([suffixes, contexts])

    return group_by_shard(blocks_df, shard_bits, repartition).applyInArrow(
        save_shard, BLOCK_SCHEMA
    )


class _Scorer:
    """A per-task scorer backed by the model's memory-mapped tables."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._order = len(model.discounts)
        tables = _TablePaths(model.folder, model.label)
        self._words = tables.open("words", model.word_shard_bits, 2)
        self._grams = [
            tables.open(
                f"{length}-grams",
                model.gram_shard_bits,
                1 if length == self._order else 5,
            )
            for length in range(1, self._order + 1)
        ]

    def measure(self, values: list[bytes]) -> list[np.ndarray]:
        """Return each text's token count, known token count, base score and score."""
        model = self._model
        hashes, bounds = _hash_words(values)
        word_ids, counts = self._words.get(hashes)
        counts = np.insert(counts, bounds[1:], model.documents)
        base_probs = (counts + 0.5) / (model.tokens + 0.5 * (model.distinct_tokens + 1))
        ngram_probs = self._probabilities(*_pad_word_ids(word_ids, bounds, self._order))

        bounds = bounds + np.arange(len(bounds))
        scores = [
            np.add.reduceat(np.log10(probs), bounds[:-1])
            for probs in (base_probs, ngram_probs)
        ]
        return [np.diff(bounds), segment_sums(counts > 0, bounds), *scores]

    def _probabilities(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute token probabilities by interpolating from the lowest order to the highest.

        The base distribution is uniform over the known tokens plus one unknown token. A token's
        context is the next lower-order n-gram ending one position earlier, so each order needs only
        one lookup. An unseen context leaves the probability unchanged.
        """
        probability = np.full(len(positions), 1 / (self._model.distinct_tokens + 1))
        total, backoff_mass = self._spare_mass(
            np.array(self._model.empty_context)[:, None], 1
        )
        for length, table in enumerate(self._grams, 1):
            ngrams = [np.roll(ids, lag) for lag in reversed(range(length))]
            stats = table.get(hash_ngrams(ngrams, self._model.gram_shard_bits))
            count = stats[0][positions]
            discount = np.array([0.0, *self._model.discounts[length - 1]])[
                np.minimum(count, 3)
            ]
            mass = count - discount + backoff_mass * probability
            np.divide(mass, total, out=probability, where=total > 0)
            if length < self._order:
                total, backoff_mass = self._spare_mass(stats[1:], length + 1)
                total = total[positions - 1]
                backoff_mass = backoff_mass[positions - 1]
        return probability

    def _spare_mass(
        self, context_stats: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's total count and the discounted mass reserved for backoff."""
        total, n1, n2, n3_plus = context_stats
        d1, d2, d3_plus = self._model.discounts[length - 1]
        return total, d1 * n1 + d2 * n2 + d3_plus * n3_plus
