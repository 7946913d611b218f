"""Tests for URL filtering: the glob automaton agrees with regex matching, and the longest matching rule wins."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from fallow.llm import reports
from fallow.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    filter_urls,
    site_rule,
)
from tests.helpers import create_dataframe, collect_sorted_rows
from tests.llm.corpus import with_extra_columns, write_corpus

PAGE_SCHEMA = {"page_id": "bigint", "url": "string"}
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
# Synthetic URLs, some intentionally malformed.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com/",
    "http://example.com",
    "http://example.com?/en/",
    "HTTP://WWW.Example.COM/en/a#b?c",
    "http://awww.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://example.com:80/en/",
    "http://example.org/a.net/es/",
    "x\n://É.net/fr/\n?u=http://a.com/",
    "http://a.net/es/" + "long/" * 5000,
]


def glob_to_regex(glob: str) -> str:
    host, slash, path = glob.partition("/")
    parts = [(host, "[^/]"), (slash + path, ".")]
    return "".join(
        {"*": wildcard + "*", "?": wildcard}.get(c, re.escape(c))
        for part, wildcard in parts
        for c in part
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aé/.*?", max_size=6), max_size=60),
    st.lists(st.text("aé🙂/.", max_size=7), min_size=1),
)
def test_first_match_agrees_with_regex(globs, texts):
    match_indices = (
        [i for i, glob in enumerate(globs) if re.fullmatch(glob_to_regex(glob), text)]
        for text in texts
    )
    automaton = GlobAutomaton(globs)
    expected = [min(indices, default=len(globs)) for indices in match_indices]
    # Vary the batch size: small batches are matched sequentially and large ones are vectorized.
    for copies in (1, 5, 40):
        assert (
            automaton.first_match(pa.array(texts * copies)).tolist()
            == expected * copies
        )


def test_long_texts_in_mixed_batch_are_matched_to_last_byte():
    automaton = GlobAutomaton([f"*.org/{'y' * 70}", "a.org/*é?z", "a.org/*"])
    long_texts = ["a.org/" + "xé" * 300_000 + suffix for suffix in ("🙂z", "🙂zz")]
    short_texts = [f"b.org/{'y' * length}" for length in range(40, 72)]
    assert automaton.first_match(pa.array([*short_texts, *long_texts])).tolist() == [
        *[3] * 30,
        0,
        3,
        1,
        2,
    ]


def test_state_bits_carry_across_word_boundaries():
    globs = [f"*.site{number}.org/{'x' * 70}*" for number in range(300)]
    texts = [
        f"www.site{number}.org/{'x' * length}"
        for number in range(300)
        for length in (69, 71)
    ]
    assert GlobAutomaton(globs).first_match(pa.array(texts)).tolist() == [
        i for n in range(300) for i in (300, n)
    ]


def test_url_verdicts_match_brute_force(spark, sample_dir, tmp_path):
    urls = (
        pq.read_table(f"{sample_dir}/pages.parquet")["url"].to_pylist() + EDGE_CASE_URLS
    )
    urls.append("http://big-casino.example.org")
    expected = []
    for page_id, url in enumerate(urls):
        host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = host.encode().lower().decode(), slash + rest
        parsed_rules = ((name, *name.split("/", 1)) for name in RULES)
        matching_rules = [
            name
            for name, domain, prefix in parsed_rules
            if f".{host}".endswith(f".{domain}") and path.startswith(f"/{prefix}")
        ]
        rule = max(matching_rules, key=len, default=None)
        blocked_words = set(re.split("[.-]", host)[:-1]) & set(
            reports.BLOCKED_HOST_WORDS
        )
        expected.append(
            (
                page_id,
                host,
                path,
                rule,
                RULES.get(rule, BLOCK if blocked_words else ALLOW),
            )
        )
    source_dir = write_corpus(
        tmp_path, pa.table({"page_id": range(len(urls)), "url": urls}), "pages"
    )
    assert (
        collect_sorted_rows(reports.url_verdicts(spark, source_dir).drop("decided_by"))
        == expected
    )
    assert {row[3] for row in expected} == {None, *RULES} and expected[-1][4] == BLOCK


def test_handles_ties_literal_wildcards_duplicates_and_column_collisions(spark):
    rules = [
        UrlRule("first", ALLOW, ("A.ORG/*",)),
        UrlRule("second", BLOCK, ("a.*/*",)),
        site_rule(ALLOW, "b", "/*"),
    ]
    rows = [(1, "x://a.org/"), (1, "x://a.org/"), (2, "x://b/c"), (None, "x://b/*c")]
    pages = with_extra_columns(
        create_dataframe(spark, PAGE_SCHEMA, rows), "rule", "Host", "decision", "row"
    )
    assert collect_sorted_rows(
        filter_urls(pages, rules, default=BLOCK),
        "page_id",
        "host",
        "rule",
        "verdict",
        "decision",
    ) == [
        (None, "b", "b/*", ALLOW, "decision"),
        *[(1, "a.org", "first", ALLOW, "decision")] * 2,
        (2, "b", None, BLOCK, "decision"),
    ]
    assert (
        collect_sorted_rows(filter_urls(pages, []), "rule", "verdict")
        == [(None, ALLOW)] * 4
    )
    assert filter_urls(pages.limit(0), rules).collect() == []
