"""Streaming job tests: incremental processing, out-of-order data and failure recovery."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from fallow.policy import DEFAULT_POLICY
from fallow.sources.storage import UpsertTable
from fallow.sources.tables import Tables
from fallow.streaming.activity import CandidatesJob, LastActivityJob, WarnedLoginsJob
from fallow.streaming.responses import NoticeResponsesJob
from fallow.streaming.usage import DailyUsageJob, UsagePeriodsJob
from tests.helpers import at, create_dataframe, collect_sorted_rows

NAME = "urn:service:1"


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that stages input rows, resumes a job from its checkpoint and returns the result rows."""

    def stage_and_process(job, **rows_by_table) -> list[tuple]:
        landing_dirs = {name: str(tmp_path / "landing" / name) for name in job.inputs}
        for name, path in landing_dirs.items():
            create_dataframe(spark, name, rows_by_table.get(name, [])).coalesce(
                1
            ).write.mode("append").parquet(path)
        job.drain(landing_dirs)
        return collect_sorted_rows(job.result())

    return stage_and_process


def test_late_login_does_not_overwrite_newer_last_activity(spark, tmp_path, feed):
    latest = at("2024-06-01")
    future = at("2030-01-01")
    assert feed(
        LastActivityJob(spark, tmp_path), logins=[("a", latest), (None, latest), ("b",)]
    ) == [("a", latest)]
    late_logins = [("a", at("2020-01-01")), ("", future)]
    assert feed(LastActivityJob(spark, tmp_path), logins=late_logins) == [
        ("", future),
        ("a", latest),
    ]


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before the write", "after the write"]
)
def test_failed_batch_is_counted_exactly_once_after_restart(
    spark, tmp_path, feed, monkeypatch, stored
):
    original_upsert = UpsertTable.upsert

    def fail_upsert(*args, **kwargs):
        if stored:
            original_upsert(*args, **kwargs)
        raise InterruptedError("stopped")

    first = at("2024-06-01 10:00")
    second = at("2024-06-01 11:00")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(UpsertTable, "upsert", fail_upsert)
        feed(DailyUsageJob(spark, tmp_path), logins=[("a", first, None, 1, first)])
    daily_usage = feed(
        DailyUsageJob(spark, tmp_path),
        logins=[("a", ts, None, 1, second) for ts in (first, second)],
    )
    assert daily_usage == [("a", date(2024, 6, 1), 2, second)]


def test_candidate_is_updated_then_deleted_as_logins_arrive(
    spark, edge_dir, tmp_path, feed
):
    def create_job() -> CandidatesJob:
        return CandidatesJob(spark, edge_dir, DEFAULT_POLICY, tmp_path)

    assert collect_sorted_rows(create_job().result())[0] == (1, None, "never_used")
    assert feed(create_job(), logins=[(NAME, at("2023-06-01"))])[0] == (
        1,
        at("2023-06-01"),
        "stale",
    )
    assert feed(create_job(), logins=[(NAME, at("2024-06-01"))])[0] == (
        2,
        None,
        "never_used",
    )


def test_alerts_are_deduplicated_per_day_and_live_job_is_unbounded(
    spark, edge_dir, tmp_path, feed
):
    tables = Tables(spark, edge_dir).replacing(
        warning_ledger=create_dataframe(spark, "warning_ledger", [(1, "removable")])
    )
    job = WarnedLoginsJob(
        spark, tables, DEFAULT_POLICY, tmp_path, until=DEFAULT_POLICY.as_of
    )
    june_alert, january_alert = (
        (1, day, "removable", "stop_removal")
        for day in (date(2024, 6, 1), date(2024, 1, 3))
    )
    assert feed(job, logins=[(NAME, at("2024-06-01 10:00"))] * 2) == [june_alert]
    next_batch = [
        (NAME, at(ts))
        for ts in ("2024-06-01 11:00", "2024-01-03", "2024-01-02", "2024-07-01")
    ]
    assert feed(job, logins=next_batch) == [january_alert, june_alert]

    live_job = WarnedLoginsJob(spark, tables, DEFAULT_POLICY, tmp_path)
    assert feed(live_job, logins=[(NAME, at("2024-08-01"))])[2:] == [
        (1, date(2024, 8, 1), "removable", "stop_removal")
    ]


def test_daily_usage_quarantines_only_rows_beyond_allowed_lateness(
    spark, tmp_path, feed
):
    job = DailyUsageJob(spark, tmp_path)
    login_at = at("2024-06-01 23:59:59")
    now = at("2024-06-08 23:59:59")
    feed(job, logins=[("a", login_at, None, 1, login_at), ("b", now, None, 1, now)])
    late_row = ("a", login_at, None, 3, at("2024-06-09"))
    daily_usage = feed(
        job,
        logins=[("a", login_at, None, 1, now), ("a", login_at, None, 2, now), late_row],
    )
    assert daily_usage == [
        ("a", date(2024, 6, 1), 2, login_at),
        ("b", date(2024, 6, 8), 1, now),
    ]
    assert collect_sorted_rows(job.set_aside()) == [late_row]


def test_daily_usage_counts_out_of_order_files(spark, tmp_path, feed):
    job = DailyUsageJob(spark, tmp_path)
    january = at("2024-01-01")
    june = at("2024-06-01")
    feed(job, logins=[("a", june, None, 1, june)])
    daily_usage = feed(
        job, logins=[("a", january, None, 1, january), ("a", june, None, 1, june)]
    )
    assert daily_usage == [
        ("a", january.date(), 1, january),
        ("a", june.date(), 1, june),
    ]


def test_backfill_does_not_double_count_after_interrupted_staging(spark, tmp_path):
    timestamps = [at("2024-06-01"), at("2024-06-02"), at("2024-06-03")]
    logins = create_dataframe(
        spark, "logins", [("a", ts, None, 1, ts) for ts in timestamps]
    )
    job = UsagePeriodsJob(spark, DEFAULT_POLICY, tmp_path)
    writer_without_marker = logins.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{job.folder}/landing/logins/version=000001/part=0")
    for _ in range(2):
        assert collect_sorted_rows(job.backfill(Tables(spark, {"logins": logins}))) == [
            ("a", timestamps[0], timestamps[2], 3, False)
        ]


def test_late_login_merges_two_usage_periods(spark, tmp_path, feed):
    job = UsagePeriodsJob(spark, DEFAULT_POLICY, tmp_path)
    first = at("2023-03-01")
    last = at("2024-02-24")
    initial_periods = feed(job, logins=[("a", first), ("a", last)])
    assert initial_periods == [
        ("a", first, first, 1, True),
        ("a", last, last, 1, False),
    ]
    assert feed(job, logins=[("a", at("2023-08-28"))] * 2) == [
        ("a", first, last, 4, False)
    ]


def test_logins_match_notices_regardless_of_arrival_order(
    spark, edge_dir, tmp_path, feed
):
    job = NoticeResponsesJob(spark, edge_dir, tmp_path)
    sent_at = at("2024-06-01")
    deadline = date(2024, 6, 15)
    login_at = at("2024-06-10")
    earlier_login_at = at("2024-06-02")
    notices = [(1, 1, sent_at, deadline), (2, 999, sent_at, deadline)]
    unmatched_row = (2, 999, deadline, 0, None)
    assert (
        feed(job, logins=[(NAME, login_at), (NAME, sent_at), (NAME, at("2024-06-15"))])
        == []
    )
    assert feed(job, sent_notices=notices * 2) == [
        (1, 1, deadline, 1, login_at),
        unmatched_row,
    ]
    assert feed(job, logins=[(NAME, login_at), (NAME, earlier_login_at)]) == [
        (1, 1, deadline, 2, earlier_login_at),
        unmatched_row,
    ]
