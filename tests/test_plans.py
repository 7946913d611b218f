"""Physical plan tests for data sizes too large to broadcast."""

import re
from contextlib import contextmanager, redirect_stdout
from datetime import date
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fallow.operators import keyed, partitions, timeline
from fallow.operators.activity import activity_summary
from fallow.operators.gaps import login_gaps
from fallow.operators.keyed import lookup
from fallow.plans import (
    audit,
    candidates,
    outcomes,
    registry,
    scenarios,
    silences,
    steps,
    usage,
)
from fallow.plans.login_log import ActivityTable, login_log_compaction
from fallow.policy import DEFAULT_POLICY
from fallow.sources.tables import Tables
from fallow.streaming.activity import WarnedLoginsJob
from fallow.streaming.responses import NoticeResponsesJob
from fallow.streaming.usage import DailyUsageJob
from tests.helpers import at, create_dataframe, collect_sorted_rows

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_executed_plan(df) -> str:
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every table written during a test, including intermediate tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def find_file_scans(plan: str, table_name: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}.parquet" in line
    ]


def test_candidates_scan_each_large_table_once_with_pruning_and_pushdown(
    spark, sample_dir
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(candidates.expiry_candidates(spark, sample_dir))
    (logins,), (attributes,), (revisions,) = (
        find_file_scans(plan, t) for t in ("logins", "entity_attributes", "revisions")
    )
    assert "ReadSchema: struct<entity_name:string,login_at:timestamp_ntz>" in logins
    assert "partial_max(login_at" in plan
    assert "EqualTo(attr_key,coin:gadgetbaseurl)" in attributes
    assert "EqualTo(state,testaccepted)" in revisions


@pytest.mark.parametrize(
    "job",
    [
        candidates.candidate_contacts,
        scenarios.policy_candidates,
        scenarios.threshold_sweep,
        usage.dormancy_trend,
        usage.logins_by_revision,
        silences.idle_gaps,
        outcomes.mistaken_notices,
        outcomes.removal_impact,
    ],
)
def test_report_scans_logins_once_without_cross_joins_broadcasts_or_python_udfs(
    spark, sample_dir, job
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(job(spark, sample_dir))
    assert len(find_file_scans(plan, "logins")) == 1
    assert not re.search("Cartesian|Broadcast|Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    "job", [audit.stage_counts, steps.flagged_entities, usage.busiest_test_services]
)
def test_report_materializes_reused_logins_to_avoid_rescan(
    spark, sample_dir, written_plans, job
):
    with settings(spark, NO_BROADCAST_CONF):
        plans = "\n".join([get_executed_plan(job(spark, sample_dir)), *written_plans])
    assert len(find_file_scans(plans, "logins")) == 1
    assert not re.search("Cartesian|Broadcast|Python|Pandas|Arrow", plans)


def test_contacts_are_aggregated_for_candidates_only_with_one_revisions_scan(
    spark, sample_dir
):
    assert (
        candidates.build_assessment(spark, sample_dir)
        .where("email IS NOT NULL AND NOT candidate")
        .isEmpty()
    )
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(candidates.candidate_contacts(spark, sample_dir))
    assert len(find_file_scans(plan, "revisions")) == 1
    assert re.search(
        r"HashAggregate\(keys=\[entity_id#\w+, revision#\w+, marker#\w+, filled#\w+\]",
        plan,
    )


def test_merging_login_batch_does_not_scan_target_table(
    spark, sample_dir, tmp_path, written_plans
):
    for batch_id in range(2):
        ActivityTable(spark, tmp_path).merge(batch_id, Tables(spark, sample_dir).logins)
    assert [plan.count("FileScan") for plan in written_plans] == [1, 1]


@pytest.mark.parametrize(
    "make_job",
    [
        lambda tables, state_dir: WarnedLoginsJob(
            tables.spark, tables, DEFAULT_POLICY, state_dir
        ),
        lambda tables, state_dir: NoticeResponsesJob(tables.spark, tables, state_dir),
        lambda tables, state_dir: DailyUsageJob(tables.spark, state_dir),
    ],
    ids=["warned logins", "notice responses", "daily usage"],
)
def test_micro_batch_prunes_unaffected_month_partitions(
    spark, edge_dir, tmp_path, written_plans, make_job
):
    tables = Tables(spark, edge_dir).replacing(
        warning_ledger=create_dataframe(spark, "warning_ledger", [(1, "removable")])
    )
    job = make_job(tables, tmp_path)
    for month in (2, 6):
        login_at = at(f"2024-0{month}-10")
        rows = {"logins": [("urn:service:1", login_at, None, 1, login_at)]}
        rows["sent_notices"] = [
            (month, 1, at(f"2024-0{month}-01"), date(2024, month, 15))
        ]
        for name in job.inputs:
            create_dataframe(spark, name, rows[name]).write.mode("append").parquet(
                str(tmp_path / name)
            )
        for february_file in tmp_path.glob("**/stored_month=2024-02-01/*.parquet"):
            february_file.write_text("made unreadable for this test")
        job.drain({name: tmp_path / name for name in job.inputs})
    assert any(
        re.search(r"PartitionFilters: \[[^]]*stored_month", plan)
        for plan in written_plans
    )


def test_backfill_stages_logins_without_sort_or_shuffle(
    spark, tmp_path, written_plans, monkeypatch
):
    job = DailyUsageJob(spark, tmp_path)
    timestamps = [None, at("2024-06-01"), at("2024-06-02"), at("2024-06-03")]
    logins = create_dataframe(
        spark, "logins", [("a", ts, None, 1, ts) for ts in timestamps]
    )
    monkeypatch.setattr(job, "drain", lambda landing: None)
    job.backfill(Tables(spark, {"logins": logins}))
    assert not re.search("Sort|Exchange", "\n".join(written_plans))
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.folder}/landing/logins/*/arrived-*")
    ) == collect_sorted_rows(logins)


def test_gaps_within_and_between_blocks_reuse_one_shuffle(spark, sample_dir):
    logins = Tables(spark, sample_dir).logins
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(
            login_gaps(logins, activity_summary(logins), ["entity_name"])
        )
    assert len(find_file_scans(plan, "logins")) == 1


def test_monthly_ranking_applies_window_group_limit_before_shuffle(spark, sample_dir):
    with settings(spark, NO_BROADCAST_CONF):
        assert re.search(
            "WindowGroupLimit.*Partial",
            get_executed_plan(usage.busiest_test_services(spark, sample_dir)),
        )


def test_skew_join_optimization_applies_with_adjacent_aggregation(spark):
    df = spark.range(0, 300_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 'hot', CAST(id % 5000 AS STRING)) AS name", "id"
    )
    lookup_df = df.groupBy("name").agg(F.max("id").alias("last"))
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_conf):
        joined = (
            lookup(df, lookup_df, "name", "left")
            .groupBy("name")
            .agg(F.sum(F.col("last") - F.col("id")))
        )
        assert "skew=true" in get_executed_plan(joined)


def test_daily_usage_shuffles_logins_and_daily_aggregates_once_each(
    spark, tmp_path, written_plans
):
    job = DailyUsageJob(spark, tmp_path)
    login_at = at("2024-06-10")
    for users in ((1, 1, None), (1, None, 2, 2)):
        logins = create_dataframe(
            spark, "logins", [("a", login_at, None, user, login_at) for user in users]
        )
        logins.write.mode("append").parquet(str(tmp_path / "logins"))
        written_plans.clear()
        job.drain({"logins": tmp_path / "logins"})
        assert sum(plan.count("Exchange") for plan in written_plans) == 2
    assert collect_sorted_rows(job.result()) == [("a", login_at.date(), 3, login_at)]


def test_attribute_changes_use_one_shuffle_sized_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 8)
    for key_count, expected_partitions in ((4, "2"), (40, "20")):
        rows = [
            (1, revision, f"key{n}", str(n or revision))
            for revision in (0, 1)
            for n in range(key_count)
        ]
        source = {"revisions": [(1, 0), (1, 1)], "entity_attributes": rows}
        with settings(spark, NO_BROADCAST_CONF):
            changes = registry.attribute_changes(
                spark,
                {name: create_dataframe(spark, name, source[name]) for name in source},
            )
            plan = get_executed_plan(changes)
        assert re.findall(
            r"Exchange hashpartitioning\(.*attr_key.*?, (\d+)\)", plan
        ) == [expected_partitions]
        assert "SortMergeJoin" not in plan
        assert collect_sorted_rows(changes) == [(1, 1, "key0", 0, "changed", "0", "1")]


@pytest.mark.parametrize(
    ("threshold", "fact_count", "join"),
    [
        ("10m", 10, "BroadcastHashJoin"),
        ("-1", 10, "ShuffledHashJoin"),
        ("-1", 10**12, "SortMergeJoin"),
    ],
)
def test_shuffled_hash_join_is_used_only_for_medium_sized_lookups(
    spark, threshold, fact_count, join
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert join in get_executed_plan(
            lookup(
                spark.range(20),
                keyed.with_hash_join_hint(spark.range(10), fact_count),
                "id",
            )
        )


@pytest.mark.parametrize("max_joined", [1, 2], ids=["beside a crowded name", "alone"])
def test_login_range_join_uses_shuffled_hash_join(spark, max_joined):
    start = at("2024-01-01")
    login_at = at("2024-02-01")
    end = at("2024-03-01")
    intervals = create_dataframe(
        spark, {"entity_name": "string"}, [("a",), ("b",), ("b",)]
    )
    logins = create_dataframe(
        spark, "logins", [("a", login_at), ("a", login_at), ("a", end), ("b", login_at)]
    )
    with settings(spark, NO_BROADCAST_CONF):
        result = timeline.with_logins_between(intervals, logins, start, end, max_joined)
        plan = get_executed_plan(result)
    assert re.findall(r"(\w+Join) .*_start#\d+ <= login_at", plan) == [
        "ShuffledHashJoin"
    ]
    assert collect_sorted_rows(result, "entity_name", "login_count") == [
        ("a", 2),
        ("b", 1),
        ("b", 1),
    ]


def test_compaction_uses_one_shuffle_sized_by_row_count(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 20)
    for user_count, expected_partitions in ((10, "2"), (60, "12")):
        rows = [
            (name, at("2024-06-10"), None, user)
            for name in ("a", "")
            for user in range(user_count)
        ]
        written_plans.clear()
        counts = login_log_compaction(
            spark, {"logins": create_dataframe(spark, "logins", rows * 2)}
        )
        assert re.findall(r"Exchange \w+\(.*, (\d+)\)", "\n".join(written_plans)) == [
            expected_partitions
        ]
        assert collect_sorted_rows(counts) == [
            ("2024-06", user_count, user_count, 2 * user_count, 1)
        ]
