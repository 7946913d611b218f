"""End-to-end tests for the expiry job: outputs, failure recovery, reruns and subsequent runs."""

import json
from datetime import date

import pytest

from fallow.plans import run
from fallow.plans.ledger import promote_stored_ledger
from fallow.plans.run import ExpiryRun, StateFilesRun, deliver_finished_runs, expiry_run
from fallow.policy import DEFAULT_POLICY
from fallow.sources.mail import PickupFolder
from fallow.sources.snapshots import (
    get_ledger_snapshot,
    load_ledger,
    read_outbox,
    save_ledger,
)
from fallow.sources.storage import read_published
from fallow.sources.tables import Tables
from tests.edge_cases import CASES, CONTACTABLE_IDS, ENTITY_ID_BY_CASE
from tests.helpers import (
    at,
    list_files,
    create_dataframe,
    read_output_lines,
    collect_sorted_rows,
)

DEADLINE = date(2024, 7, 15)
DEADLINE_DAY_POLICY = DEFAULT_POLICY.at(at("2024-07-15"))
PLAIN_ENTITY_ID = ENTITY_ID_BY_CASE["plain"]


def read_latest_ledger(spark, state_dir) -> list[tuple]:
    return collect_sorted_rows(
        load_ledger(spark, f"{state_dir}/ledger", at("2100-01-01"))
    )


def with_login(spark, source, entity_id: int, login_at: str) -> Tables:
    tables = Tables(spark, source)
    login = create_dataframe(
        spark, "logins", [(f"urn:service:{entity_id}", at(login_at))]
    )
    return tables.replacing(logins=tables.logins.union(login))


def test_run_writes_all_outputs(spark, edge_dir, tmp_path):
    ledger = create_dataframe(
        spark,
        "warning_ledger",
        [(PLAIN_ENTITY_ID, "pending", date(2024, 7, 8)), (900, "removable", None)],
    )
    job = ExpiryRun(
        spark,
        Tables(spark, edge_dir).replacing(warning_ledger=ledger),
        DEFAULT_POLICY,
        tmp_path,
    )
    job.execute()

    opened_ids = [
        entity_id for entity_id in CONTACTABLE_IDS if entity_id != PLAIN_ENTITY_ID
    ]
    candidate_ids = [str(entity_id) for entity_id, case in CASES.items() if case.reason]
    assert read_latest_ledger(spark, tmp_path) == sorted(
        collect_sorted_rows(ledger) + [(n, "pending", DEADLINE) for n in opened_ids]
    )
    assert collect_sorted_rows(read_outbox(spark, job.outbox_dir), "entity_id") == [
        (n,) for n in opened_ids
    ]
    assert collect_sorted_rows(
        read_published(spark, job.report_dir, "earlier_pending")
    ) == [(PLAIN_ENTITY_ID, date(2024, 7, 8))]
    assert sorted(read_output_lines(tmp_path, "listing"), key=int) == candidate_ids
    assert read_output_lines(tmp_path, "joined") == [",".join(candidate_ids)]
    stage_counts = dict(
        collect_sorted_rows(read_published(spark, job.report_dir, "stage_counts"))
    )
    audit_counts = dict(
        collect_sorted_rows(
            read_published(spark, job.report_dir, "stage_audit")
            .groupBy("stage")
            .count()
        )
    )
    assert stage_counts == audit_counts | {"scoped": 21}


def test_run_requires_only_core_tables_and_columns(spark, edge_dir):
    tables = Tables(spark, edge_dir)
    source = {
        "entities": tables.entities,
        "revisions": tables.revisions.drop("revised_at"),
        "entity_attributes": tables.attributes,
        "logins": tables.logins.select("entity_name", "login_at"),
    }
    assert collect_sorted_rows(
        expiry_run(spark, source), "entity_id", "transition"
    ) == [(n, "opened") for n in CONTACTABLE_IDS]


def test_ledger_is_updated_when_there_are_no_candidates(spark, empty_dir, tmp_path):
    ledger = create_dataframe(
        spark,
        "warning_ledger",
        [(1, "pending", date(2024, 7, 8)), (2, "pending", date(2024, 7, 1))],
    )
    expiry_run(
        spark,
        Tables(spark, empty_dir).replacing(warning_ledger=ledger),
        out_dir=tmp_path,
    )
    assert read_latest_ledger(spark, tmp_path) == [(2, "removable", None)]


@pytest.mark.parametrize(
    ("policy", "step"),
    [(DEADLINE_DAY_POLICY, "promoted"), (DEADLINE_DAY_POLICY.rechecked(), "released")],
)
def test_only_rechecked_policy_honours_logins_since_last_run(
    spark, edge_dir, tmp_path, policy, step
):
    expiry_run(spark, edge_dir, out_dir=tmp_path)
    changes = expiry_run(
        spark,
        with_login(spark, edge_dir, PLAIN_ENTITY_ID, "2024-07-10"),
        policy,
        tmp_path,
    )
    transitions = dict(collect_sorted_rows(changes, "entity_id", "transition"))
    assert (
        transitions[PLAIN_ENTITY_ID],
        transitions[ENTITY_ID_BY_CASE["no logins"]],
    ) == (step, "promoted")


def test_restart_preserves_decisions_despite_new_logins(
    spark, edge_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(run, "save_ledger", interrupt)
        expiry_run(spark, edge_dir, out_dir=tmp_path)
    assert read_latest_ledger(spark, tmp_path) == []
    pickup = PickupFolder(str(tmp_path / "pickup"))
    assert deliver_finished_runs(
        spark, tmp_path, pickup, DEFAULT_POLICY.as_of
    ).isEmpty()

    expiry_run(
        spark,
        with_login(spark, edge_dir, PLAIN_ENTITY_ID, "2024-06-30"),
        out_dir=tmp_path,
    )
    assert read_latest_ledger(spark, tmp_path) == [
        (n, "pending", DEADLINE) for n in CONTACTABLE_IDS
    ]
    delivered = deliver_finished_runs(spark, tmp_path, pickup, DEFAULT_POLICY.as_of)
    assert collect_sorted_rows(delivered, "entity_id", "status") == [
        (n, "sent") for n in CONTACTABLE_IDS
    ]


def test_completed_run_is_idempotent_and_rejects_earlier_date_or_changed_policy(
    spark, edge_dir, tmp_path
):
    first_result = collect_sorted_rows(expiry_run(spark, edge_dir, out_dir=tmp_path))
    files = list_files(tmp_path)
    assert (
        collect_sorted_rows(expiry_run(spark, edge_dir, out_dir=tmp_path))
        == first_result
    )
    with pytest.raises(ValueError, match="already stands at 2024-07-01"):
        expiry_run(spark, edge_dir, DEFAULT_POLICY.at(at("2024-06-01")), tmp_path)
    with pytest.raises(ValueError, match="other premises"):
        expiry_run(spark, edge_dir, DEFAULT_POLICY.rechecked(), tmp_path)
    assert list_files(tmp_path) == files


def test_json_state_is_written_back_as_one_document_per_kind(spark, edge_dir, tmp_path):
    # The second document is intentionally truncated.
    files = create_dataframe(
        spark,
        "state_files",
        [(1, "pending", '{"1":"08-07-2024"}'), (2, "removable", '{"4":')],
    )
    run.expiry_run_json_state(
        spark, Tables(spark, edge_dir).replacing(state_files=files), out_dir=tmp_path
    )
    (pending,), (removable,) = (
        read_output_lines(tmp_path, f"file_kind={kind}")
        for kind in ("pending", "removable")
    )
    assert json.loads(pending) == {str(n): "15-07-2024" for n in CONTACTABLE_IDS} | {
        "1": "08-07-2024"
    }
    assert removable == "{}"
    (report_dir,) = tmp_path.glob("reports/run=*")
    assert collect_sorted_rows(
        read_published(spark, report_dir, "state_quarantine"), "file_id"
    ) == [(2,)]


def test_next_run_recovers_from_interrupted_state_rewrite(
    spark, edge_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def create_run(policy) -> StateFilesRun:
        return StateFilesRun(
            spark, edge_dir, policy, tmp_path / "state", pending_dir, removable_file
        )

    pending_dir = tmp_path / "the pending"
    removable_file = tmp_path / "removable.json"
    pending_dir.mkdir()
    (pending_dir / "good.json").write_text('{"1":"22-07-2024"}')
    (pending_dir / "emptied.json").touch()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(run, "rewrite_state_files", interrupt)
        create_run(DEFAULT_POLICY).execute()
    create_run(DEADLINE_DAY_POLICY).execute()

    contents = {path.name: path.read_text() for path in pending_dir.glob("[a-z_]*")}
    assert contents == {
        "emptied.json": "{}",
        "good.json": "{}",
        "shard-000000.json": contents["shard-000000.json"],
    }
    assert json.loads(contents["shard-000000.json"])["1"] == "22-07-2024"
    assert json.loads(removable_file.read_text()) == {
        str(n): "" for n in CONTACTABLE_IDS[1:]
    }
    report_dir = create_run(DEFAULT_POLICY).report_dir
    quarantined = read_published(spark, report_dir, "state_quarantine")
    [(path,)] = collect_sorted_rows(
        quarantined.join(
            read_published(spark, report_dir, "earlier_state_files"), "file_id"
        ),
        "file_path",
    )
    assert path.endswith("/emptied.json")


def test_standalone_promotion_uses_latest_committed_snapshot(spark, tmp_path):
    entries = [
        (1, "pending", date(2024, 7, 1)),
        (2, "pending", date(2024, 6, 30)),
        (3, "pending", None),
    ]
    for day, rows in (
        ("2024-06-17", []),
        ("2024-06-24", entries),
        ("2024-06-28", [(9, "removable", None)]),
    ):
        save_ledger(create_dataframe(spark, "warning_ledger", rows), tmp_path, at(day))
    (success_marker,) = tmp_path.glob("run=20240628*/*/_SUCCESS")
    success_marker.unlink()

    expected = [
        (1, "removable", None, True),
        (*entries[1], False),
        (*entries[2], False),
    ]
    assert (
        collect_sorted_rows(promote_stored_ledger(spark, tmp_path, DEFAULT_POLICY))
        == expected
    )
    assert (
        collect_sorted_rows(promote_stored_ledger(spark, tmp_path, DEFAULT_POLICY))
        == expected
    )
    assert (
        collect_sorted_rows(
            get_ledger_snapshot(spark, tmp_path, at("2024-06-24")).read()
        )
        == entries
    )


def test_missing_state_is_empty(spark, tmp_path):
    assert promote_stored_ledger(
        spark, tmp_path / "nothing here", DEFAULT_POLICY
    ).isEmpty()
