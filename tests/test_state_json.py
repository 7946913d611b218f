"""Ledger JSON serialization tests, checked against Python's JSON parser. The malformed documents are synthetic."""

import gzip
import json
import re
from datetime import date, datetime
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fallow.operators.state_json import (
    validate_state_files,
    ledger_from_json,
    ledger_to_json,
)
from fallow.plans.state import candidate_id_export, state_export
from fallow.sources import folders
from fallow.sources.exports import (
    read_state_files,
    rewrite_state_files,
    state_documents,
)
from fallow.sources.storage import read_published
from tests.awkward import MALFORMED_DOCUMENTS
from tests.helpers import create_dataframe, sort_rows, collect_sorted_rows

KEYS = st.one_of(st.integers(0, 20).map(str), st.text('01 -x\n\\"é', max_size=3))
VALUES = st.one_of(
    st.from_regex(r"[0-3][0-9]-[01][0-9]-202[34]", fullmatch=True),
    st.text(',}"\\', max_size=2),
)
DOCUMENTS = st.builds(
    json.dumps,
    st.dictionaries(KEYS, VALUES, max_size=4),
    indent=st.sampled_from([None, 1]),
)


@st.composite
def edited(draw) -> str:
    text = draw(DOCUMENTS)
    start = draw(st.integers(0, len(text)))
    return (
        text[:start]
        + draw(st.text('{}[]",: 1\\', max_size=1))
        + text[start + draw(st.integers(0, 2)) :]
    )


def get_validation_error(key: str, value: str) -> str | None:
    if not re.fullmatch("[0-9]{1,18}", key):
        return "bad_id"
    try:
        return (
            None
            if datetime.strptime(value, "%d-%m-%Y").strftime("%d-%m-%Y") == value
            else "bad_deadline"
        )
    except ValueError:
        return "bad_deadline"


def validate_with_python(text: str | None) -> list[tuple]:
    try:
        members = json.loads(text, object_pairs_hook=tuple)
    except (TypeError, ValueError):
        members = "damaged"
    if members in (None, []):
        return []
    if not isinstance(members, tuple) or not all(
        isinstance(value, str) for _, value in members
    ):
        return [(None, None, "unreadable_file")]
    return [
        (key, value, get_validation_error(key, value))
        for key, value in dict(members).items()
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.one_of(DOCUMENTS, edited()), min_size=20, max_size=40))
def test_validation_matches_strict_parser(spark, texts):
    texts = [*texts, *MALFORMED_DOCUMENTS]
    validated = validate_state_files(
        create_dataframe(
            spark, "state_files", [(n, "pending", text) for n, text in enumerate(texts)]
        )
    )
    expected = [
        (n, *entry)
        for n, text in enumerate(texts)
        for entry in validate_with_python(text)
    ]
    assert collect_sorted_rows(
        validated, "file_id", "entry_key", "entry_value", "problem"
    ) == sort_rows(expected)


def test_large_ledger_round_trips_through_json(spark):
    ledger = spark.range(200_000).selectExpr(
        "id * 3 AS entity_id",
        "IF(id % 5 = 0, 'removable', 'pending') AS status",
        "IF(id % 5 = 0, NULL, date_add(DATE '2020-01-01', CAST(id % 2000 AS INT))) AS deadline",
    )
    documents = ledger_to_json(ledger, shard_size=400_000).withColumn(
        "file_id", F.xxhash64("file_kind", "shard")
    )
    deserialized = ledger_from_json(documents)
    assert (
        deserialized.exceptAll(ledger).isEmpty()
        and ledger.exceptAll(deserialized).isEmpty()
    )


def test_multiline_files_are_parsed_and_removable_takes_precedence(spark, tmp_path):
    (tmp_path / "pending.json").write_text(
        '{\n  "7": "15-07-2024",\n  "009": "08-07-2024"\n}\n'
    )
    (tmp_path / "removable.json").write_text('{"9":""}')
    files = read_state_files(
        spark, tmp_path / "pending.json", tmp_path / "removable.json"
    )
    assert collect_sorted_rows(ledger_from_json(files)) == [
        (7, "pending", date(2024, 7, 15)),
        (9, "removable", None),
    ]


def test_missing_file_is_empty_state_and_zero_byte_file_is_unreadable(spark, tmp_path):
    (tmp_path / "pending.json").touch()
    files = read_state_files(
        spark, tmp_path / "pending.json", tmp_path / "removable.json"
    )
    assert collect_sorted_rows(validate_state_files(files), "file_kind", "problem") == [
        ("pending", "unreadable_file")
    ]


def test_gzipped_state_file_is_decompressed(spark, tmp_path):
    (tmp_path / "removable.json.gz").write_bytes(gzip.compress(b'{"9":""}'))
    files = read_state_files(
        spark, tmp_path / "pending.json", tmp_path / "removable.json.gz"
    )
    assert collect_sorted_rows(ledger_from_json(files)) == [(9, "removable", None)]


def test_driver_py4j_calls_do_not_scale_with_state_file_count(spark, tmp_path):
    documents = create_dataframe(spark, {"json_text": "string"}, [('{"7":""}',)])
    gateway = spark.sparkContext._gateway._gateway_client

    def count_rewrite_calls(file_count: int) -> int:
        state_dir = tmp_path / f"{file_count} files"
        state_dir.mkdir()
        file_names = [f"old #{number} 100%.json" for number in range(file_count)]
        for name in (*file_names, "shard-000000.json"):
            (state_dir / name).write_text('{"1":""}')
        with patch.object(
            gateway, "send_command", wraps=gateway.send_command
        ) as send_command_spy:
            rewrite_state_files(documents, state_dir)
        contents = {
            path.name: path.read_text().strip() for path in state_dir.glob("[!.]*")
        }
        assert contents == dict.fromkeys(file_names, "{}") | {
            "shard-000000.json": '{"7":""}'
        }
        # Exclude Py4J memory commands ("m"): they only release objects and depend on Python's GC timing.
        return sum(
            not call.args[0].startswith("m") for call in send_command_spy.call_args_list
        )

    assert count_rewrite_calls(300) < count_rewrite_calls(3) + 200


def test_cleared_state_file_passes_checksum_verification(spark, tmp_path):
    old_df, new_df = (
        create_dataframe(spark, {"json_text": "string"}, [(text,)]).coalesce(1)
        for text in ('{"1":""}', '{"7":""}')
    )
    old_df.write.text(str(tmp_path / "state"))
    rewrite_state_files(new_df, tmp_path / "state")
    assert collect_sorted_rows(spark.read.text(str(tmp_path / "state"))) == [
        ('{"7":""}',),
        ("{}",),
    ]


def test_remote_files_are_overwritten_via_hadoop(spark):
    files = create_dataframe(
        spark,
        {"file_path": "string"},
        [("hdfs://store/a%20b.json",), ("hdfs://store/new.json",)],
    )
    with patch.object(folders, "write_file") as write_file:
        folders.overwrite_files(files, b"{}", spared={"hdfs://store/new.json"})
    write_file.assert_called_once_with(spark, "hdfs://store/a b.json", [b"{}"])


def test_state_export_reports_missing_deadlines_and_overwrites_previous_export(
    spark, tmp_path
):
    def export_and_read(*entries) -> list[tuple]:
        state_export(
            spark,
            {"warning_ledger": create_dataframe(spark, "warning_ledger", entries)},
            tmp_path,
        )
        return collect_sorted_rows(
            state_documents(spark, tmp_path).read(), "file_kind", "json_text"
        )

    first_export = export_and_read(
        (12, "pending", date(2024, 7, 8)),
        (7, "pending", date(2024, 7, 15)),
        (8, "pending", None),
    )
    assert first_export == [
        ("pending", '{"7":"15-07-2024","12":"08-07-2024"}'),
        ("removable", "{}"),
    ]
    assert collect_sorted_rows(
        read_published(spark, tmp_path, "pending_without_deadline"), "entity_id"
    ) == [(8,)]
    assert export_and_read((7, "removable", None)) == [
        ("pending", "{}"),
        ("removable", '{"7":""}'),
    ]


def test_id_export_overwrites_previous_export(spark, edge_dir, empty_dir, tmp_path):
    assert not candidate_id_export(spark, edge_dir, out_dir=tmp_path).isEmpty()
    assert candidate_id_export(spark, empty_dir, out_dir=tmp_path).isEmpty()
