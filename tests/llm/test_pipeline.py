"""End-to-end tests for the corpus pipeline's filtering, deduplication and packing stages."""

import random

import corpus_pipeline
from tests.helpers import create_arrow_table, collect_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, random_words, write_corpus


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(7)
    clean_rows = [
        (doc_id, " ".join(random_words(rng, 100 + 50 * doc_id)), "en")
        for doc_id in range(10)
    ]
    rows = [
        *clean_rows,
        clean_rows[0],
        (10, " ".join(random_words(rng, 20)), None),
        (11, None, "en"),
        (12, "12 345 !", "en"),
        (13, clean_rows[3][1].replace(" ", "  "), "en"),
        (14, clean_rows[4][1] + " and a new ending", "en"),
        (15, "это совсем другой язык без метки", None),
    ]
    table = create_arrow_table(
        DOCUMENT_SCHEMA
        | dict.fromkeys(["score", "kept", "node", "length", "sequence_id"], "string"),
        rows,
    )
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, table))
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in (0, 1, 2, 4, 5, 6, 7, 8, 9, 10, 13)
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
