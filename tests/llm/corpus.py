"""Helpers for building small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_arrow_table, create_dataframe, sort_rows

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "lang": "string"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "a",
    "  two  spaces   and a tail  ",
    "It's what they'll say, isn't it? 'Sure'--we've 1,024.50 of 'em",
    "line\r\nbreaks\n\n  indented\n\ttabbed \n next",
    "<s> </s> <unk> <0x0A> end<|endoftext|>start <|endoftext|> ",
    "a \u2581 marked\u2581\u2581 space",
    "nul\x00and\x1c\x1d\x1f separators \x7f \x85 \xa0 \u2003 \u2028 \u3000 done",
    "Éé ÄÖÜß İı ǅ \ufb01 e\u0301 \ufffd",
    "日本語のテキスト、空白なし。ሰላም 🙂👩\u200d👩\u200d👧 \U00010348",
    " " * 700 + "x" + "=" * 1500 + "ab" * 900,
]

_ALPHABET = [
    *"aabeehinorst  ",
    *"'.,\n\t1é",
    *"A\u00a0語🙂",
    " the",
    "ing",
    "  ",
    "'s",
    "\r\n",
    "<|endoftext|>",
]


def random_texts(count: int, seed: int = 0, max_length: int = 120) -> list[str]:
    """Generate random strings of letters, whitespace, punctuation and multibyte characters."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_ALPHABET, k=rng.randrange(max_length)))
        for _ in range(count)
    ]


def random_words(rng: random.Random, count: int) -> list[str]:
    """Sample words from a vocabulary large enough to avoid accidental n-gram collisions."""
    return [f"w{rng.randrange(1_000_000)}" for _ in range(count)]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang) rows."""
    return create_dataframe(spark, DOCUMENT_SCHEMA, rows)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns that each contain their own name, plus an all-null `blank` column."""
    return df.withColumns(
        {**{name: F.lit(name) for name in names}, "blank": F.lit(None).cast("string")}
    )


def write_corpus(
    corpus_dir: Path, rows: Iterable[Sequence] | pa.Table, table_name: str = "documents"
) -> str:
    """Write one Parquet table to a corpus directory and return the directory."""
    pq.write_table(
        (
            rows
            if isinstance(rows, pa.Table)
            else create_arrow_table(DOCUMENT_SCHEMA, rows)
        ),
        corpus_dir / f"{table_name}.parquet",
    )
    return str(corpus_dir)


def read_texts(corpus_dir: str) -> dict[int, str]:
    """Read the corpus texts keyed by document ID, replacing null texts with empty strings."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    }


def query_corpus(corpus_dir: str, table_name: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on one corpus table and return its sorted rows."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(table_name)
        return sort_rows(conn.sql(sql).fetchall())
