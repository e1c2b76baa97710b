"""Small synthetic test corpora, including edge cases that commonly break operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Possible input column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    *(
        "score",
        "kept",
        "size",
        "draw",
        "row",
        "row_key",
        "features",
        "prediction",
        "label",
    ),
    *(
        "block",
        "fingerprint",
        "n_tokens",
        "offset",
        "count",
        "name",
        "_key0",
        "_RULE0",
        "a.b",
    ),
]

_SYLLABLES = ["ka", "lo", "mi", "ré", "tu", "sha", "ven", "or", "ül", "pe", "dra", "no"]


def generate_text(num_words: int, seed: int) -> str:
    """Generate text from synthetic words, some of which occur frequently."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


def edge_case_documents(long_doc_words: int = 40_000) -> list[Document]:
    """Return null, blank, short, non-ASCII, very long and duplicate texts, with null and duplicate IDs."""
    base_text = generate_text(120, seed=1)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, "One"),
        (5, "  Two  WORDS "),
        (6, "ÉCOLE İstanbul 日本語 😀 a\u00a0b\u3000 c ▁ ▁d e\u0301 \x00 \x1c\x85 end"),
        (7, "<s> </s> <unk> a<|endoftext|> <|ENDOFTEXT|> it's 3.14, e.g., x.,y"),
        (8, base_text),
        (8, base_text),
        (8, generate_text(50, seed=2)),
        (-9, base_text.replace(" ", "  ")),
        (10, base_text),
        (None, base_text),
        (None, generate_text(30, seed=3)),
        (2**62, generate_text(long_doc_words, seed=4)),
        (12, "ha" * 3_000),
    ]


def create_documents_df(
    spark: SparkSession,
    documents: Iterable[Document],
    sources: Sequence[str | None] = ("a", None),
) -> DataFrame:
    """Create a DataFrame of up to three partitions with round-robin sources and all ``CONFLICTING_COLUMNS``."""
    documents = list(documents)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
        "text": pa.array([text for _, text in documents], pa.string()),
        "source": pa.array(
            [sources[i % len(sources)] for i in range(len(documents))], pa.string()
        ),
        **dict.fromkeys(
            CONFLICTING_COLUMNS, pa.array(["theirs"] * len(documents), pa.string())
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def read_documents(corpus_dir: str) -> list[Document]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


def write_corpus(
    corpus_dir: Path,
    documents: Sequence[Document],
    labels: Sequence[tuple[int, int | None]] = (),
) -> str:
    """Write a Parquet corpus with two sources, one of them null, and return its directory."""
    string_type, long_type = pa.string(), pa.int64()
    schemas = {
        "documents": pa.schema(
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
            }
        ),
        "labels": pa.schema({"doc_id": long_type, "toxic": pa.int32()}),
    }
    document_rows = [
        (*document, None, "a" if i % 2 else None)
        for i, document in enumerate(documents)
    ]
    for (name, schema), rows in zip(schemas.items(), (document_rows, labels)):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def run_duckdb_query(corpus_dir: str, table_name: str, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(table_name)
        return pa.table(conn.sql(query)).to_pylist()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.support.rows.to_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
