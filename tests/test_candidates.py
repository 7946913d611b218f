"""Tests for the expiry candidate rules on handwritten edge cases, and for consistency between the candidate sets."""

import json
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from fallow.operators.activity import activity_to_logins, last_activity
from fallow.operators.keyed import except_by_key
from fallow.plans import audit, scenarios, steps
from fallow.plans.candidates import (
    build_assessment,
    candidate_contacts,
    exempt_entities,
    expiry_candidates,
)
from fallow.policy import DEFAULT_POLICY, MailSettings, Policy
from fallow.sources.tables import Tables
from fallow.sources.schemas import TABLE_SCHEMAS
from tests.edge_cases import CASES, ENTITY_ID_BY_CASE
from tests.helpers import collect_sorted_rows

DEFAULT_REASONS = {
    entity_id: case.reason for entity_id, case in CASES.items() if case.reason
}


def get_expiry_reasons(spark, source, **overrides) -> dict[int, str]:
    return dict(
        collect_sorted_rows(
            expiry_candidates(spark, source, replace(DEFAULT_POLICY, **overrides)),
            "entity_id",
            "reason",
        )
    )


def test_edge_cases_have_expected_reasons(spark, edge_dir):
    assert get_expiry_reasons(spark, edge_dir) == DEFAULT_REASONS


def test_edge_cases_have_expected_contact_slots(spark, edge_dir):
    expected_slots = {
        entity_id: case.slot
        for entity_id, case in CASES.items()
        if case.slot is not None
    }
    assert (
        dict(
            collect_sorted_rows(
                candidate_contacts(spark, edge_dir), "entity_id", "slot"
            )
        )
        == expected_slots
    )


def test_cut_log_ignores_logins_after_as_of(spark, edge_dir):
    assert get_expiry_reasons(spark, edge_dir, cut_log=True) == DEFAULT_REASONS | {
        ENTITY_ID_BY_CASE["login after the run"]: "stale"
    }


def test_strict_marker_must_be_non_empty_and_current(spark, edge_dir):
    no_longer_exempt = {
        ENTITY_ID_BY_CASE["empty marker"]: "stale",
        ENTITY_ID_BY_CASE["old marker"]: "stale",
    }
    assert (
        get_expiry_reasons(spark, edge_dir, strict_marker=True)
        == DEFAULT_REASONS | no_longer_exempt
    )
    assert collect_sorted_rows(
        audit.exemption_review(spark, edge_dir).filter("lost_if_strict"), "entity_id"
    ) == [(14,), (16,)]


def test_scope_supports_like_patterns(spark, edge_dir):
    added = {
        ENTITY_ID_BY_CASE["moved to production"]: "stale",
        ENTITY_ID_BY_CASE["identity provider"]: "stale",
    }
    assert (
        get_expiry_reasons(
            spark, edge_dir, entity_type="saml20-%", state="____accepted"
        )
        == DEFAULT_REASONS | added
    )


def test_policy_controls_day_thresholds(spark, edge_dir):
    added = {
        ENTITY_ID_BY_CASE["login on the cutoff"]: "stale",
        ENTITY_ID_BY_CASE["registered on the grace cutoff"]: "never_used",
    }
    assert (
        get_expiry_reasons(spark, edge_dir, inactive_days=179, grace_days=59)
        == DEFAULT_REASONS | added
    )


def test_policy_controls_contact_type_and_slots(spark, edge_dir):
    support_contacts = candidate_contacts(
        spark, edge_dir, replace(DEFAULT_POLICY, contact_type="support")
    )
    assert collect_sorted_rows(support_contacts, "entity_id", "slot") == [
        (ENTITY_ID_BY_CASE["support contact first"], 0)
    ]
    high_slot_contacts = candidate_contacts(
        spark, edge_dir, replace(DEFAULT_POLICY, contact_slots=(3, 2))
    )
    assert collect_sorted_rows(high_slot_contacts, "entity_id", "slot") == [
        (ENTITY_ID_BY_CASE["support contact first"], 2),
        (ENTITY_ID_BY_CASE["contact in slot 3"], 3),
    ]


def test_single_pass_matches_set_difference_and_assessment(spark, awkward_dir):
    single_pass_rows = collect_sorted_rows(
        expiry_candidates(spark, awkward_dir), "entity_id"
    )
    set_difference = except_by_key(
        steps.flagged_entities(spark, awkward_dir), exempt_entities(spark, awkward_dir)
    )
    assert single_pass_rows == collect_sorted_rows(set_difference, "entity_id")
    assert single_pass_rows == collect_sorted_rows(
        build_assessment(spark, awkward_dir).filter("candidate"), "entity_id"
    )


def test_result_is_invariant_to_row_order_partitioning_and_duplicate_logins(
    spark, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    shuffled = tables.replacing(
        entity_attributes=tables.attributes.repartition(5).sortWithinPartitions(
            "attr_value", ascending=False
        ),
        revisions=tables.revisions.repartition(3),
        logins=tables.logins.union(tables.logins).repartition(7),
    )
    assert collect_sorted_rows(
        candidate_contacts(spark, shuffled)
    ) == collect_sorted_rows(candidate_contacts(spark, tables))


def test_last_activity_table_can_replace_login_log(spark, edge_dir):
    tables = Tables(spark, edge_dir)
    assert (
        get_expiry_reasons(
            spark,
            tables.replacing(logins=activity_to_logins(last_activity(tables.logins))),
        )
        == DEFAULT_REASONS
    )


def test_audit_stage_partition_is_independently_readable(spark, edge_dir, tmp_path):
    audit.stage_audit(spark, edge_dir, out_dir=tmp_path)
    (partition_dir,) = tmp_path.glob("stage_audit/*/stage=stale")
    details = dict(
        collect_sorted_rows(
            spark.read.parquet(str(partition_dir)), "entity_id", "detail"
        )
    )
    assert json.loads(details[ENTITY_ID_BY_CASE["plain"]]) == {
        "current_revision": 1,
        "last_login_at": "2023-06-01T00:00:00.000",
    }


def test_policy_candidates_handles_large_policy_table(spark, edge_dir):
    policy_exprs = [
        "id",
        "'saml20-sp'",
        "IF(id = 100004, 'test%', 'none')",
        "180",
        "60",
        "14",
    ]
    policies = (
        spark.range(100_005)
        .selectExpr(*policy_exprs)
        .toDF(*TABLE_SCHEMAS["run_policies"])
    )
    candidates = scenarios.policy_candidates(
        spark, Tables(spark, edge_dir).replacing(run_policies=policies)
    )
    assert collect_sorted_rows(candidates, "policy_id", "entity_id") == [
        (100_004, n) for n, case in CASES.items() if case.reason
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"as_of": datetime(2024, 7, 1, tzinfo=UTC)},
        {"as_of": "2024-07-01"},
        {"notice_days": 0},
        {"contact_slots": ()},
        {"promotion": "soon"},
    ],
)
def test_rejects_invalid_policy(settings):
    with pytest.raises(ValueError):
        Policy(**{"as_of": DEFAULT_POLICY.as_of, **settings})


def test_rejects_unknown_recipient_mode():
    with pytest.raises(ValueError, match="recipient_mode"):
        MailSettings(recipient_mode="everyone")
