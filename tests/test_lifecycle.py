"""Tests for ledger state transitions under both promotion rules and their replay over a run calendar."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from fallow.operators import lifecycle
from fallow.plans import replay, replay_sql
from fallow.plans.run import run_cycle
from fallow.policy import DEFAULT_POLICY, EXACT_DAY, PROMOTION_RULES
from fallow.sources.storage import read_published
from fallow.sources.tables import Tables
from tests.awkward import generate_adversarial_tables
from tests.helpers import (
    assert_matches_sql,
    at,
    create_dataframe,
    collect_sorted_rows,
    write_tables,
)

PAST = date(2024, 6, 30)
TODAY = date(2024, 7, 1)
FUTURE = date(2024, 7, 2)
NEW = date(2024, 7, 15)

# Columns: previous status, deadline, contactable, expected transition under the exact-day and rechecked rules.
TRUTH_TABLE = [
    (None, None, True, "opened", "opened"),
    ("pending", FUTURE, True, "carried", "carried"),
    ("pending", FUTURE, False, "released", "released"),
    ("pending", TODAY, True, "promoted", "promoted"),
    ("pending", TODAY, False, "promoted", "released"),
    ("pending", PAST, True, "carried", "promoted"),
    ("pending", PAST, False, "released", "released"),
    ("pending", None, True, "carried", "carried"),
    ("pending", None, False, "released", "released"),
    ("removable", None, True, "kept", "kept"),
    ("removable", None, False, "kept", "kept"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    return create_dataframe(
        spark,
        "warning_ledger",
        [(n, *row[:2]) for n, row in enumerate(TRUTH_TABLE) if row[0]],
    )


@pytest.fixture(scope="module")
def contactable(spark):
    return create_dataframe(
        spark,
        {"entity_id": "bigint"},
        [(n,) for n, row in enumerate(TRUTH_TABLE) if row[2]],
    )


def get_expected_transitions(promotion: str) -> list[str]:
    return [row[3] if promotion == EXACT_DAY else row[4] for row in TRUTH_TABLE]


@pytest.mark.parametrize("promotion", PROMOTION_RULES)
def test_advance_ledger_matches_truth_table(ledger, contactable, promotion):
    updated_ledger = lifecycle.advance_ledger(
        ledger, contactable, replace(DEFAULT_POLICY, promotion=promotion)
    )
    next_states = {
        "opened": ("pending", NEW),
        "promoted": ("removable", None),
        "kept": ("removable", None),
    }
    next_states["released"] = (None, None)
    assert collect_sorted_rows(
        updated_ledger, "entity_id", "transition", "status", "deadline"
    ) == [
        (n, transition, *next_states.get(transition, TRUTH_TABLE[n][:2]))
        for n, transition in enumerate(get_expected_transitions(promotion))
    ]


@pytest.mark.parametrize("promotion", PROMOTION_RULES)
def test_transition_operators_match_truth_table(ledger, contactable, promotion):
    policy = replace(DEFAULT_POLICY, promotion=promotion)
    transition_dfs = {
        "opened": lifecycle.open_pending(ledger, contactable, policy),
        "carried": lifecycle.carry_pending(ledger, contactable, policy),
        "released": lifecycle.release_pending(ledger, contactable, policy),
        "promoted": lifecycle.promote_due(ledger, contactable, policy),
        "kept": lifecycle.removal_queue(ledger),
    }
    actual = sorted(
        (n, transition)
        for transition, df in transition_dfs.items()
        for (n,) in collect_sorted_rows(df, "entity_id")
    )
    assert actual == list(enumerate(get_expected_transitions(promotion)))


@pytest.mark.parametrize("promotion", PROMOTION_RULES)
def test_run_cycle_is_idempotent_for_same_run_time(spark, awkward_dir, promotion):
    tables = Tables(spark, awkward_dir)
    policy = replace(DEFAULT_POLICY, promotion=promotion)
    first_ledger, first_notices = run_cycle(spark, tables, tables.ledger, policy)
    second_ledger, second_notices = run_cycle(spark, tables, first_ledger, policy)
    assert collect_sorted_rows(second_ledger) == collect_sorted_rows(first_ledger)
    assert first_notices.count() > 0
    assert second_notices.isEmpty()


def test_replay_of_long_calendar_matches_sql(spark, tmp_path):
    calendar = [
        (run_id, at("2023-09-01") + timedelta(days=2 * run_id)) for run_id in range(150)
    ]
    data_dir = write_tables(
        tmp_path, generate_adversarial_tables(seed=1) | {"run_calendar": calendar}
    )
    assert_matches_sql(
        replay.ledger_replay(spark, data_dir), data_dir, replay_sql.LEDGER_REPLAY
    )


def test_replayed_ledger_matches_sequential_runs(spark, sample_dir, tmp_path):
    run_times = [at("2024-05-01 02:00"), at("2024-05-15 02:00"), at("2024-06-30 02:00")]
    tables = Tables(spark, sample_dir).replacing(
        run_calendar=create_dataframe(spark, "run_calendar", enumerate(run_times))
    )
    replay.ledger_replay(spark, tables, out_dir=tmp_path)
    replayed_df = read_published(spark, tmp_path, "replay_ledger")
    for promotion in PROMOTION_RULES:
        policy = replace(DEFAULT_POLICY, promotion=promotion, cut_log=True)
        ledger = create_dataframe(spark, "warning_ledger", [])
        for run_at in run_times:
            ledger, _ = run_cycle(spark, tables, ledger, policy.at(run_at))
        assert collect_sorted_rows(
            replayed_df.filter(replayed_df.rule_set == promotion), *ledger.columns
        ) == collect_sorted_rows(ledger)
