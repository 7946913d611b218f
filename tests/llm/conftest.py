"""Shared corpus fixture for the report tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    random_texts,
    write_corpus,
)


@pytest.fixture(scope="session")
def corpus_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus of the sample documents followed by edge cases, random texts and one very long text."""
    sample_rows = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=list(DOCUMENT_SCHEMA)
    ).to_pylist()
    extra_texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(400),
        "A very long text, CC BY its maker. " * 20_000,
    ]
    rows = [
        *(tuple(row.values()) for row in sample_rows),
        *enumerate(extra_texts, start=1_000_000),
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows)
