"""Tests for notice content, notice IDs and outbox persistence."""

from dataclasses import replace
from datetime import date

from fallow.operators.notices import compose_notices
from fallow.plans import notices, notices_sql, steps
from fallow.policy import DEFAULT_POLICY, MailSettings
from fallow.sources.tables import Tables
from tests.edge_cases import CONTACTABLE_IDS
from tests.helpers import (
    at,
    list_files,
    create_dataframe,
    collect_sorted_rows,
    fetch_sql_rows,
)

# All names and addresses in these tests are fictional.
CONTACT_SCHEMA = {
    "entity_id": "bigint",
    **dict.fromkeys(("entity_uri", "email", "given_name", "surname"), "string"),
}


def test_notice_body_includes_contact_service_and_time_limits(spark, sample_dir):
    sql = f"SELECT entity_id, concat(given_name, ' ', surname), entity_uri FROM ({notices_sql.UNWARNED_CONTACTS})"
    expected = fetch_sql_rows(sample_dir, sql)
    actual = collect_sorted_rows(
        steps.notice_texts(spark, sample_dir), "entity_id", "notice_id", "body"
    )
    assert len({notice_id for _, notice_id, _ in actual}) == len(expected) > 0
    for (_, name, uri), (_, _, body) in zip(expected, actual, strict=True):
        assert all(
            part in body
            for part in (f"Dear {name},", uri or "", "180 days", "60 days", "14 days")
        )


def test_compose_notices_handles_nulls_and_preserves_format_characters(spark):
    contacts = create_dataframe(
        spark,
        CONTACT_SCHEMA,
        [(1, None, "a@example.org"), (2, "urn:%s{0}", "b@example.org", "100%", "{x}")],
    )
    mail = MailSettings(
        "contact",
        desk_address="help%desk@example.org",
        sender_name="Registry Team",
        subject="Idle",
    )
    policy = replace(DEFAULT_POLICY, inactive_days=365, notice_days=30, mail=mail)
    null_name_row, special_chars_row = (
        compose_notices(contacts, policy).orderBy("entity_id").collect()
    )
    assert (null_name_row.to_name, "null" in null_name_row.body) == (" ", False)
    assert all(
        part in special_chars_row.body
        for part in ("100% {x}", "urn:%s{0}", "365 days", "2024-07-31", "help%desk@")
    )
    assert (
        special_chars_row.to_address,
        special_chars_row.from_name,
        special_chars_row.subject,
    ) == ("b@example.org", "Registry Team", "Idle")


def test_notice_id_depends_only_on_entity_and_deadline(spark):
    def get_notice_id(email: str, as_of: str) -> str:
        contacts = create_dataframe(spark, CONTACT_SCHEMA, [(7, "urn:a", email)])
        return compose_notices(contacts, DEFAULT_POLICY.at(at(as_of))).first().notice_id

    assert get_notice_id("a@example.org", "2024-07-01") == get_notice_id(
        "b@example.org", "2024-07-01 09:30"
    )
    assert get_notice_id("a@example.org", "2024-07-01") != get_notice_id(
        "a@example.org", "2024-07-02"
    )


def test_outbox_write_is_idempotent(spark, edge_dir, tmp_path):
    initial_rows = collect_sorted_rows(
        steps.first_run_outbox(spark, edge_dir, out_dir=tmp_path)
    )
    files_before = list_files(tmp_path)
    assert [row[0] for row in initial_rows] == CONTACTABLE_IDS
    assert (
        collect_sorted_rows(notices.desk_notices(spark, edge_dir, out_dir=tmp_path))
        == initial_rows
    )
    assert list_files(tmp_path) == files_before


def test_outbox_merge_is_idempotent_and_applies_sent_notices(spark, edge_dir, tmp_path):
    deadline = date(2024, 7, 15)
    sent_at = at("2024-07-01 00:05")
    queued = [
        (entity_id, deadline, "queued", 0, None, True) for entity_id in CONTACTABLE_IDS
    ]
    assert (
        collect_sorted_rows(notices.outbox_merge(spark, edge_dir, out_dir=tmp_path))
        == queued
    )
    assert (
        collect_sorted_rows(notices.outbox_merge(spark, edge_dir, out_dir=tmp_path))
        == queued
    )

    sent_notices = create_dataframe(
        spark, "sent_notices", [(1, 1, sent_at, deadline)] * 2
    )
    merged_df = notices.outbox_merge(
        spark,
        Tables(spark, edge_dir).replacing(sent_notices=sent_notices),
        out_dir=tmp_path,
    )
    assert collect_sorted_rows(merged_df) == [
        (1, deadline, "sent", 1, sent_at, True),
        *queued[1:],
    ]
