"""Tests that incremental tables match a full rebuild regardless of batch order or interruptions."""

import pytest
from pyspark.sql import functions as F

from fallow.operators.activity import activity_summary, valid_logins
from fallow.operators.batches import split_by_time
from fallow.plans import ledger, ledger_sql, login_log, login_log_sql
from fallow.plans.estimates import approx_rolling_users
from fallow.plans.registry import (
    STATE_CHANGES_SCHEMA,
    StateHistory,
    build_state_periods,
)
from fallow.plans.retention import RetainedLog
from fallow.sources.tables import Tables
from tests.helpers import (
    assert_matches_sql,
    at,
    list_files,
    create_dataframe,
    collect_sorted_rows,
)


def test_split_by_time_yields_each_row_once_in_order(spark, awkward_dir):
    logins = Tables(spark, awkward_dir).logins
    batches = [
        collect_sorted_rows(batch, "received_at")
        for batch in split_by_time(logins, "received_at", 4)
    ]
    assert all(batches) and sum(batches, []) == collect_sorted_rows(
        logins, "received_at"
    )


def test_incremental_activity_table_matches_full_rebuild(spark, awkward_dir, tmp_path):
    logins = Tables(spark, awkward_dir).logins
    batches = split_by_time(logins, "received_at", 4)
    for batch_id in (3, 0, 3, 2, 1, 0):
        login_log.ActivityTable(spark, tmp_path).merge(batch_id, batches[batch_id])
    assert collect_sorted_rows(
        login_log.ActivityTable(spark, tmp_path).read()
    ) == collect_sorted_rows(activity_summary(valid_logins(logins)))


def test_late_arriving_revision_splits_stored_period(spark, tmp_path):
    def make_revision(revision_number: int, state: str | None) -> tuple:
        return 1, revision_number, "saml20-sp", state, at(f"2024-01-0{revision_number}")

    history = StateHistory(spark, tmp_path)
    history.merge(
        "a",
        create_dataframe(
            spark,
            STATE_CHANGES_SCHEMA,
            [
                make_revision(1, "test"),
                make_revision(2, "test"),
                make_revision(5, "test"),
            ],
        ),
    )
    assert collect_sorted_rows(history.read()) == [
        (1, 1, 5, "saml20-sp", "test", at("2024-01-01"), None, True)
    ]
    history.merge(
        "b",
        create_dataframe(
            spark,
            STATE_CHANGES_SCHEMA,
            [make_revision(3, None), make_revision(1, "test")],
        ),
    )
    assert collect_sorted_rows(history.read()) == [
        (1, 1, 2, "saml20-sp", "test", at("2024-01-01"), at("2024-01-03"), False),
        (1, 3, 3, "saml20-sp", None, at("2024-01-03"), at("2024-01-05"), False),
        (1, 5, 5, "saml20-sp", "test", at("2024-01-05"), None, True),
    ]


def test_incremental_state_history_matches_full_rebuild(spark, awkward_dir, tmp_path):
    revisions = Tables(spark, awkward_dir).revisions
    batches = split_by_time(revisions, "revised_at", 3)
    for batch_id in (2, 0, 2, 1):
        StateHistory(spark, tmp_path).merge(batch_id, batches[batch_id])
    assert collect_sorted_rows(
        StateHistory(spark, tmp_path).read()
    ) == collect_sorted_rows(build_state_periods(revisions))


def test_compaction_keeps_earliest_duplicate_and_records_reject_reasons(
    spark, tmp_path
):
    noon = at("2024-05-01 12:00")
    early = at("2024-05-01 12:01")
    late = at("2024-05-02")
    rows = [("a", noon, None, 1, received_at) for received_at in (late, None, early)]
    rows += [("", noon), ("", noon), ("a", None), ("a", at("2024-07-01"))]
    login_log.login_log_compaction(
        spark, {"logins": create_dataframe(spark, "logins", rows)}, out_dir=tmp_path
    )
    compacted_df = login_log.compacted_log(spark, tmp_path).read()
    assert collect_sorted_rows(
        compacted_df, "login_month", "reject_reason", "received_at"
    ) == [
        ("2024-05", None, early),
        ("2024-05", "no_name", None),
        ("2024-05", "no_name", None),
        ("2024-07", "future_time", None),
        ("none", "no_time", None),
    ]


def test_compaction_overwrites_only_reloaded_months(spark, awkward_dir, tmp_path):
    login_log.login_log_compaction(spark, awkward_dir, out_dir=tmp_path)
    rerun_df = login_log.login_log_compaction(spark, awkward_dir, out_dir=tmp_path)
    assert_matches_sql(rerun_df, awkward_dir, login_log_sql.LOGIN_LOG_COMPACTION)

    june_source = {
        "logins": create_dataframe(spark, "logins", [("a", at("2024-06-05"))])
    }
    expected = [
        ("2024-06", 1, 0, 0, 1) if row[0] == "2024-06" else row
        for row in collect_sorted_rows(rerun_df)
    ]
    assert (
        collect_sorted_rows(
            login_log.login_log_compaction(spark, june_source, out_dir=tmp_path)
        )
        == expected
    )


def test_incremental_log_merge_matches_full_load(spark, awkward_dir, tmp_path):
    batches = split_by_time(Tables(spark, awkward_dir).logins, "received_at", 3)
    for batch_id in (0, 1, 0, 2):
        source = {"logins": batches[batch_id]}
        compacted_df = login_log.login_log_compaction(
            spark, source, out_dir=tmp_path, batch_id=str(batch_id)
        )
        rolling_users = approx_rolling_users(spark, source, out_dir=tmp_path)
    assert_matches_sql(compacted_df, awkward_dir, login_log_sql.LOGIN_LOG_COMPACTION)
    assert collect_sorted_rows(rolling_users) == collect_sorted_rows(
        approx_rolling_users(spark, awkward_dir)
    )


def test_erasure_interrupted_after_aggregation_does_not_double_count(spark, tmp_path):
    cutoff = at("2023-07-02")
    before_cutoff = at("2023-07-01 23:59:59.999999")
    logins = create_dataframe(
        spark,
        "logins",
        [
            ("a", before_cutoff),
            ("a", before_cutoff),
            ("a", cutoff),
            ("a", None),
            (None, before_cutoff),
            ("", None),
        ],
    )
    interrupted_log = RetainedLog(spark, tmp_path)
    interrupted_log.load_once(logins)
    interrupted_log.sum_up(at("2024-07-01"))
    restarted_log = RetainedLog(spark, tmp_path)
    assert restarted_log.erase(at("2024-07-01")) == [f"{tmp_path}/log/version=000001"]
    assert collect_sorted_rows(restarted_log.sizes()) == [
        (None, 0, 1, before_cutoff),
        ("", 1, 0, None),
        ("a", 2, 2, cutoff),
    ]


def test_purge_resumes_after_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    tables = Tables(spark, awkward_dir)
    removable_df = tables.ledger.filter("status = 'removable'")
    finished, interrupted = (
        ledger.PurgeableTable(spark, tmp_path, name)
        for name in ("entities", "revisions")
    )
    finished.load_once(tables)
    finished.purge(removable_df)
    interrupted.load_once(tables)
    monkeypatch.setattr(interrupted.table, "replace", raise_interrupted)
    with pytest.raises(InterruptedError):
        interrupted.purge(removable_df.filter(F.col("entity_id") < 60))

    assert_matches_sql(
        ledger.registry_purge(spark, tables, tmp_path),
        awkward_dir,
        ledger_sql.REGISTRY_PURGE,
    )
    files_before = list_files(tmp_path)
    assert_matches_sql(
        ledger.registry_purge(spark, tables, tmp_path),
        awkward_dir,
        ledger_sql.REGISTRY_PURGE,
    )
    assert list_files(tmp_path) == files_before
    assert collect_sorted_rows(
        interrupted.table.read().union(interrupted.archive.read())
    ) == collect_sorted_rows(tables.revisions)
