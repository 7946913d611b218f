"""Tests for WARC parsing and revisit resolution. All records are synthetic, and some are intentionally corrupt."""

import gzip
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa

from fallow.llm.revisits import resolve_revisits
from fallow.llm.urls import canonical_url
from fallow.llm.warc import RECORD_SCHEMA, parse_warc, read_warc
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import with_extra_columns

PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
START = datetime(2024, 3, 1, tzinfo=UTC)


def build_warc_record(
    name: str, block: bytes, record_type: str = "response", more: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nwarc-record-id: {name}\r\nWARC-Target-URI: <http://a.org/>\r\n{more}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def response(name, url, micros, *headers, **changes) -> dict:
    captured_at = None if micros is None else START + timedelta(microseconds=micros)
    record = {
        "record_id": name,
        "record_type": "response",
        "target_uri": url,
        "captured_at": captured_at,
    }
    return (
        record
        | {
            "http_status": 200,
            "http_headers": list(headers),
            "payload": str(name).encode(),
        }
        | changes
    )


def revisit(name, url, micros, *headers, **changes) -> dict:
    defaults = {
        "record_type": "revisit",
        "profile": PROFILE,
        "http_status": 304,
        "payload": b"",
    }
    return response(name, url, micros, *headers, **defaults | changes)


def create_records_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, RECORD_SCHEMA))


def test_reads_files_and_resolves_revisits_across_archives(spark, tmp_path):
    payload = b"\x00\xff\r\n\r\nWARC/1.0\r\n" * 50_000
    http_header = b'HTTP/1.1 200 OK\r\nETag:\r\n "x"\r\n\r\n'
    response_record = build_warc_record(
        "r", http_header + payload, more="WARC-Date: 2024-03-01T00:00:00Z\r\n"
    )
    revisit_headers = (
        f"WARC-Date: 2024-03-01T00:00:00.5Z\r\nWARC-Profile: {PROFILE}\r\n"
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(build_warc_record("i", b"about", "warcinfo"))
        + gzip.compress(response_record)
    )
    (tmp_path / "b.warc").write_bytes(
        build_warc_record("v", b'HTTP/2 304\netag: "x"\n\n', "revisit", revisit_headers)
    )
    resolved = resolve_revisits(read_warc(spark, tmp_path))
    assert collect_sorted_rows(
        resolved, "record_id", "url", "validator", "payload"
    ) == [("v", "http://a.org/", "etag", payload)]


def test_reports_corrupt_records_and_keeps_valid_ones(spark):
    valid_record = build_warc_record("good", b"text")
    archives = {
        "cut": valid_record + build_warc_record("cut", b"0123456789")[:-9],
        "gzip": gzip.compress(valid_record) + gzip.compress(valid_record)[:12],
        "length": b"WARC/1.0\r\nContent-Length: many\r\n\r\nlost\r\n" + valid_record,
        "noise": b"some\nnoise\n" + valid_record,
        "null": None,
        "void": b"",
    }
    parsed = parse_warc(
        spark.createDataFrame(archives.items(), "path string, content binary")
    )
    assert (
        collect_sorted_rows(parsed.filter("problem IS NULL"), "archive", "payload")
        == [(name, b"text") for name in archives][:4]
    )
    assert (
        collect_sorted_rows(parsed.filter("problem IS NOT NULL"), "archive")
        == [(name,) for name in archives][:4]
    )


def test_canonical_urls(spark):
    urls = {
        "HTTP://Example.ORG:80": "http://example.org/",
        "https://example.org:443/A?b=C#d": "https://example.org/A?b=C",
        "https://example.org:80?q": "https://example.org:80/?q",
        "example.org/path": None,
        None: None,
    }
    raw_urls = spark.createDataFrame([(url,) for url in urls], "url string")
    assert dict(raw_urls.select("url", canonical_url("url")).collect()) == urls


def test_revisit_validators_header_merging_and_edge_cases(spark):
    strong_etag = ("ETag", '"1"')
    weak_etag = ("etag", 'W/"1"')
    last_modified = ("Last-Modified", "Monday")
    stored_headers = [
        strong_etag,
        last_modified,
        ("Content-Length", "1"),
        ("Vary", "a"),
        ("vary", "b"),
        ("Hop", "old"),
    ]
    revisit_headers = [
        weak_etag,
        ("VARY", "c"),
        ("content-length", "0"),
        ("Connection", "close, HOP"),
        ("Hop", "new"),
    ]
    rows = [
        *[response("a", "http://a/", 0, *stored_headers)] * 2,
        response("cut off", "http://a/", 1, truncated="length"),
        response("error", "http://a/", 2, http_status=500),
        response("no payload", "http://a/", 3, payload=None),
        response("b1", "http://b/", 0),
        response("b2", "http://b/", 0, weak_etag, payload=b""),
        response(None, None, None),
        revisit("merged", "HTTP://A:80#top", 9, *revisit_headers),
        *[revisit("by date", "http://a/", 9, last_modified)] * 2,
        revisit("tag first", "http://a/", 9, ("ETag", '"2"'), last_modified),
        revisit(
            "silent",
            "http://elsewhere/",
            9,
            http_headers=None,
            refers_to_uri="http://b/",
        ),
        revisit("strong", "http://b/", 9, strong_etag),
        revisit("undated", "http://b/", 9, last_modified),
        revisit("same instant", "http://a/", 0, strong_etag),
        revisit(None, None, None),
        revisit("other profile", "http://a/", 9, profile="identical-payload-digest"),
    ]
    resolved = resolve_revisits(
        with_extra_columns(
            create_records_df(spark, rows), "url", "serial", "outcome", "source"
        )
    )
    assert collect_sorted_rows(
        resolved, "record_id", "outcome", "validator", "source_record_id", "payload"
    ) == [
        (None, "no_earlier_response", None, None, None),
        *[("by date", "resolved", "last-modified", "a", b"a")] * 2,
        ("merged", "resolved", "etag", "a", b"a"),
        ("same instant", "no_earlier_response", None, None, None),
        ("silent", "resolved", None, "b2", b""),
        ("strong", "validator_mismatch", "etag", "b2", None),
        ("tag first", "validator_mismatch", "etag", "a", None),
        ("undated", "validator_missing", None, "b2", None),
    ]
    [(headers,)] = collect_sorted_rows(
        resolved.filter("record_id = 'merged'"), "http_headers"
    )
    assert headers == [
        last_modified,
        ("Content-Length", "1"),
        ("Hop", "old"),
        weak_etag,
        ("VARY", "c"),
    ]


def test_finds_latest_prior_response_across_all_time_bucket_sizes(spark):
    rng = random.Random(5)
    offsets = {
        sum(rng.randrange(6) << shift for shift in (0, 17, 35, 40)) for _ in range(700)
    }
    captures = [
        (
            offset,
            rng.choice(["http://hot/"] * 4 + ["http://cold/"]),
            rng.random() < 0.08,
        )
        for offset in offsets
    ]
    expected, latest_by_url = [], {}
    for offset, url, is_response in sorted(captures):
        if is_response:
            latest_by_url[url] = str(offset)
        else:
            expected.append((str(offset), latest_by_url.get(url)))
    rows = [
        (response if is_response else revisit)(str(offset), url, offset)
        for offset, url, is_response in captures
    ]
    assert collect_sorted_rows(
        resolve_revisits(create_records_df(spark, rows)),
        "record_id",
        "source_record_id",
    ) == sorted(expected)


def test_empty_input_returns_no_revisits(spark):
    assert (
        resolve_revisits(
            parse_warc(spark.createDataFrame([], "path string, content binary"))
        ).collect()
        == []
    )
