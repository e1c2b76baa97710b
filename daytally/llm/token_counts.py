"""Map-side token counting using a two-tier lookup of token counts per pre-token."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, when

from daytally.llm.frames import bounded_sample
from daytally.llm.hashing import HashTable, hash_spans
from daytally.llm.texts import TextBuffer, map_texts, segment_sums, to_utf8_bytes
from daytally.llm.tokenizing import Encoder, broadcast_tokenizer, get_worker_encoder

TABLE_ENTRIES = 1 << 16
SAMPLE_DOCUMENTS = 2048
SAMPLE_DOCUMENT_BYTES = 1 << 13


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_entries: int = TABLE_ENTRIES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, matching the tokenizer library.

    The first tier is a broadcast hash table of token counts for the ``table_entries`` most frequent
    pre-tokens, at 24 bytes per entry. Misses fall back to the worker's caching encoder. No shuffle
    is needed. The table is built from at most ``sample_documents`` short documents; the sample
    affects only performance, never the counts.

    Null or empty text has zero bytes and zero tokens, and long text is not truncated. Each input
    row produces one output row, including duplicates and rows with a null id. Empty input produces
    empty output.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    short_text = when(octet_length("text") <= SAMPLE_DOCUMENT_BYTES, col("text"))
    sample = bounded_sample(
        docs.select("doc_id", to_utf8_bytes(short_text)), sample_documents
    ).collect()
    sample_texts = TextBuffer([bytes(row.text) for row in sample])
    count_table = build_token_count_table(
        get_worker_encoder(tokenizer), sample_texts, table_entries
    )
    broadcast_table = spark.sparkContext.broadcast(tuple(count_table))

    def count_chunk(values: list[bytes]) -> list[np.ndarray]:
        encoder = get_worker_encoder(tokenizer)
        texts = TextBuffer(values)
        starts, ends = encoder.pre_tokens(texts)
        hashes = hash_spans(texts, starts, ends)
        token_counts = HashTable(*broadcast_table.value).get(hashes)
        misses = np.flatnonzero(token_counts < 0)
        token_counts[misses] = encoder.lengths(
            texts, starts[misses], ends[misses], hashes[misses]
        )
        return [texts.sizes, segment_sums(token_counts, texts.bounds(starts))]

    return map_texts(docs, count_chunk, "n_bytes long, n_tokens long")


def build_token_count_table(
    encoder: Encoder, texts: TextBuffer, max_entries: int
) -> HashTable:
    """Build a table from pre-token hash to token count for the most frequent pre-tokens."""
    starts, ends = encoder.pre_tokens(texts)
    hashes, first_idx, counts = np.unique(
        hash_spans(texts, starts, ends), return_index=True, return_counts=True
    )
    top_idx = np.argsort(-counts, kind="stable")[:max_entries]
    table = HashTable.with_room_for(len(top_idx))
    hashes = hashes[top_idx]
    first_idx = first_idx[top_idx]
    table.put(
        hashes, encoder.lengths(texts, starts[first_idx], ends[first_idx], hashes)
    )
    return table
