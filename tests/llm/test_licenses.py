"""Tests that license scans find every phrase, tolerate edited notices and run without Python UDFs."""

import re

import pytest

from fallow.llm import reports
from fallow.llm.license_templates import FAMILY_PHRASES, LICENSE_NAMES, Template
from fallow.llm.licenses import find_license_spans, scan_licenses
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, read_texts, with_extra_columns, write_corpus

NOTICE = [f"word{i}" for i in range(40)]
TEMPLATES = [Template("made-up", " ".join(NOTICE), min_score=0.8)]


def tokenize_words(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def find_phrase_matches(words: list[str], templates) -> list[tuple[int, str]]:
    phrases = [
        (tokenize_words(template.wording), template.label) for template in templates
    ]
    candidates = (
        (pos, phrase, label)
        for phrase, label in phrases
        for pos, word in enumerate(words)
        if word == phrase[0]
    )
    return sorted(
        (pos, label)
        for pos, phrase, label in candidates
        if words[pos : pos + len(phrase)] == phrase
    )


def brute_force_license_matches(corpus_dir: str) -> list[tuple]:
    rows = []
    for doc_id, text in sorted(read_texts(corpus_dir).items()):
        words = tokenize_words(text)
        base_matches, all_matches = find_phrase_matches(
            words, FAMILY_PHRASES
        ), find_phrase_matches(words, FAMILY_PHRASES + LICENSE_NAMES)
        match_bounds = (
            (base_matches[0][0], base_matches[-1][0]) if base_matches else (None, None)
        )
        labels = [
            ",".join(sorted({label for _, label in matches}))
            for matches in (base_matches, all_matches)
        ]
        rows.append(
            (
                doc_id,
                len(words),
                len(base_matches),
                *match_bounds,
                *labels,
                float(bool(all_matches)),
            )
        )
    return rows


def test_license_report_matches_brute_force_without_python_udfs(spark, corpus_dir):
    report_df = reports.license_labels(spark, corpus_dir)
    assert collect_sorted_rows(report_df) == brute_force_license_matches(corpus_dir)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_handles_adjacent_partial_and_lookalike_phrases(spark, tmp_path):
    texts = [
        "cc by cc by cc cc by",
        "ALL_RIGHTS\n\nReserved;general-public/license",
        "all rights not reserved, ccby, general public",
        "cc\u00a0by all rights reservedé \u212a cc",
        "Licensed under CC BY-NC 4.0.",
    ]
    source_dir = write_corpus(tmp_path, enumerate(texts))
    expected = brute_force_license_matches(source_dir)
    assert [row[2] for row in expected] == [3, 2, 0, 0, 1]
    assert collect_sorted_rows(reports.license_labels(spark, source_dir)) == expected


def test_fuzzy_match_tolerates_edits_and_lowers_score(spark):
    variants = [
        NOTICE,
        NOTICE[:10] + ["three", "words", "more"] + NOTICE[10:],
        NOTICE[:10] + NOTICE[14:30] + ["other"] + NOTICE[31:],
        NOTICE[:32],
        NOTICE[:31],
        NOTICE[20:] + NOTICE[:20],
        NOTICE + NOTICE,
    ]
    docs_df = documents(
        spark,
        [
            (i, "two words " + " ".join(words) + " end")
            for i, words in enumerate(variants)
        ],
    )
    assert collect_sorted_rows(
        find_license_spans(docs_df, TEMPLATES),
        "doc_id",
        "first_word",
        "passage",
        "score",
    ) == [
        (0, 2, NOTICE, 1.0),
        (1, 2, variants[1], 1 - 3 / 40),
        (2, 2, variants[2], 1 - 5 / 40),
        (3, 2, variants[3], 1 - 8 / 40),
        (6, 2, NOTICE, 1.0),
        (6, 42, NOTICE, 1.0),
    ]


def test_labels_reworded_mit_notice(spark, tmp_path):
    text = """// Permission is hereby granted, free of charge, to any person or company obtaining a copy
              // of this library and associated documentation files (the "Software"), to deal in the Software
              // without restriction."""
    [row] = reports.license_labels(spark, write_corpus(tmp_path, [(1, text)])).collect()
    assert (row.base_labels, row.labels, row.score) == (
        "",
        "mit",
        pytest.approx(1 - 3 / 29),
    )


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    rows = [(1, "cc by"), (1, "cc by"), (1, "a b c"), (None, "x cc by"), (2, None)]
    docs_df = with_extra_columns(
        documents(spark, rows), "words", "template", "gram", "text_hash", "spans"
    )
    assert collect_sorted_rows(
        scan_licenses(docs_df), "doc_id", "n_words", "spans.first_word"
    ) == [
        (None, 3, [1]),
        (1, 2, [0]),
        (1, 2, [0]),
        (1, 3, []),
        (2, 0, []),
    ]
    assert scan_licenses(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(docs_df, [Template("none", "...")])
