"""End-to-end CLI tests, from loading settings to email delivery. All addresses and passwords are dummy values."""

import json
from datetime import date
from pathlib import Path

import pytest

from fallow.catalog import JOBS
from fallow.cli import main
from fallow.plans.login_log import ActivityTable
from fallow.policy import DEFAULT_POLICY
from fallow.settings import Settings
from fallow.sources.snapshots import load_ledger, read_outbox, save_ledger
from fallow.sources.storage import read_published
from fallow.sources.tables import Tables
from fallow.streaming.activity import LastActivityJob
from tests.edge_cases import CONTACTABLE_IDS, ENTITY_ID_BY_CASE
from tests.helpers import at, create_dataframe, collect_sorted_rows, write_tables

REPO_ROOT = Path(__file__).parents[1]


def fallow(command: str, **options) -> None:
    flags = [
        str(arg)
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", value)
    ]
    main([*command.split(), *flags])


def test_end_to_end_from_first_run_to_removal_queue(spark, edge_dir, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    state_dir = tmp_path / "state"
    settings_path.write_text(
        '[policy]\nnotice_days = 30\n[mail]\nrecipient_mode = "contact"\n'
    )
    fallow(
        "run",
        settings=settings_path,
        source=edge_dir,
        state_dir=state_dir,
        as_of="2024-07-01",
        notice_days=1,
    )
    assert f"opened|{len(CONTACTABLE_IDS):5}" in capsys.readouterr().out

    fallow(
        "deliver",
        state_dir=state_dir,
        pickup_dir=tmp_path / "pickup",
        as_of="2024-07-01",
    )
    emails = [path.read_text() for path in tmp_path.glob("pickup/*.eml")]
    assert len(emails) == len(CONTACTABLE_IDS) and all(
        "ops@example.org" in email for email in emails
    )

    fallow("run --rechecked", source=edge_dir, state_dir=state_dir, as_of="2024-07-02")
    fallow(
        "job removal_queue",
        source=edge_dir,
        ledger_from=state_dir,
        as_of="2024-07-02",
        out_dir=tmp_path,
    )
    queue = read_published(spark, tmp_path / "results", "removal_queue")
    assert collect_sorted_rows(queue, "entity_id", "advice") == [
        (n, "remove") for n in CONTACTABLE_IDS
    ]


def test_run_with_json_state_and_activity_table(spark, edge_dir, tmp_path, capsys):
    pending_path = tmp_path / "pending.json"
    removable_path = tmp_path / "removable.json"
    activity_dir = tmp_path / "activity"
    pending_path.write_text('{"1":"01-07-2024","x":"01-07-2024"}')
    removable_path.write_text("[]")
    fallow(
        "merge activity", source=edge_dir, batch_id="history", table_dir=activity_dir
    )
    command = f"run --json-state {pending_path} {removable_path}"
    fallow(
        command,
        source=edge_dir,
        state_dir=tmp_path,
        activity_dir=activity_dir,
        as_of="2024-07-01",
    )
    assert "bad_id|    1" in capsys.readouterr().out
    ledger = load_ledger(spark, tmp_path / "ledger", at("2024-07-02"))
    assert collect_sorted_rows(ledger, "entity_id", "status") == [
        (1, "removable"),
        *((n, "pending") for n in CONTACTABLE_IDS[1:]),
    ]

    assert json.loads(pending_path.read_text()) == {
        str(n): "15-07-2024" for n in CONTACTABLE_IDS[1:]
    }
    removable_path.write_text('{"1":"", "900":""}')
    fallow(
        command,
        source=edge_dir,
        state_dir=tmp_path,
        activity_dir=activity_dir,
        as_of="2024-07-08",
    )
    notified_ids = collect_sorted_rows(
        read_outbox(spark, tmp_path / "outbox"), "entity_id"
    )
    assert (
        len(notified_ids) == len(set(notified_ids))
        and removable_path.read_text() == '{"1":"","900":""}'
    )


def test_login_after_as_of_does_not_mask_activity_in_rechecked_run(
    spark, edge_dir, tmp_path
):
    extra_logins = create_dataframe(
        spark,
        "logins",
        [("urn:service:1", at("2024-06-30")), ("urn:service:1", at("2024-07-03"))],
    )
    activity_dir = tmp_path / "activity"
    ActivityTable(spark, activity_dir).merge(
        "all", Tables(spark, edge_dir).logins.union(extra_logins)
    )
    fallow(
        "run --rechecked",
        source=edge_dir,
        state_dir=tmp_path,
        activity_dir=activity_dir,
        as_of="2024-07-01",
    )
    inactive_ids = [
        (n,)
        for n in CONTACTABLE_IDS
        if n not in (1, ENTITY_ID_BY_CASE["login after the run"])
    ]
    assert (
        collect_sorted_rows(read_outbox(spark, tmp_path / "outbox"), "entity_id")
        == inactive_ids
    )


def test_standalone_promote_followed_by_run(spark, edge_dir, tmp_path):
    entries = create_dataframe(
        spark, "warning_ledger", [(1, "pending", date(2024, 7, 1))]
    )
    save_ledger(entries, tmp_path / "ledger", at("2024-06-17"))
    with pytest.raises(SystemExit, match="start a run instead"):
        fallow("promote --rechecked", state_dir=tmp_path, as_of="2024-07-01")
    fallow("promote", state_dir=tmp_path, as_of="2024-07-01")
    assert collect_sorted_rows(
        load_ledger(spark, tmp_path / "ledger", at("2024-07-02"))
    ) == [(1, "removable", None)]

    fallow("run", source=edge_dir, state_dir=tmp_path, as_of="2024-07-01")
    fallow("promote", state_dir=tmp_path, as_of="2024-07-01")
    ledger = load_ledger(spark, tmp_path / "ledger", at("2024-07-02"))
    assert collect_sorted_rows(ledger, "entity_id", "status") == [
        (1, "removable"),
        *((n, "pending") for n in CONTACTABLE_IDS[1:]),
    ]


def test_promote_in_empty_state_dir_does_not_shadow_source_ledger(spark, tmp_path):
    fallow("promote", state_dir=tmp_path, as_of="2024-06-30")
    initial_ledger = create_dataframe(spark, "warning_ledger", [(1, "removable", None)])
    assert collect_sorted_rows(
        load_ledger(spark, tmp_path / "ledger", at("2024-07-01"), initial_ledger)
    ) == [(1, "removable", None)]


def test_ignore_case_applies_to_batch_and_streaming_jobs(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "source",
        {"logins": [("A ", at("2024-06-02")), ("a", at("2024-06-01"))]},
    )
    fallow(
        "job unregistered_login_names --ignore-case",
        source=source_dir,
        out_dir=tmp_path,
    )
    assert collect_sorted_rows(
        read_published(spark, tmp_path / "results", "unregistered_login_names"),
        "entity_name",
    ) == [("a",)]
    fallow(
        "follow last_activity --ignore-case",
        logins=f"{source_dir}/logins*",
        out_dir=tmp_path,
    )
    assert collect_sorted_rows(LastActivityJob(spark, tmp_path).result()) == [
        ("a", at("2024-06-02"))
    ]


def test_erase_preserves_verdicts_and_prints_obsolete_paths(
    spark, edge_dir, tmp_path, capsys
):
    fallow("erase", source=edge_dir, table_dir=tmp_path, as_of="2024-07-01")
    [retained_dir] = tmp_path.glob("log/*")
    assert capsys.readouterr().out == ""
    assert (
        spark.read.parquet(str(retained_dir))
        .filter("login_at < '2023-07-02'")
        .isEmpty()
    )
    fallow(
        "erase",
        source=edge_dir,
        table_dir=tmp_path,
        as_of="2024-07-01",
        retention_days=1,
    )
    assert (
        capsys.readouterr().out.split() == [str(retained_dir)] and retained_dir.exists()
    )
    fallow(
        "run",
        source=edge_dir,
        state_dir=tmp_path,
        retained_log=tmp_path,
        as_of="2024-07-01",
    )
    assert collect_sorted_rows(
        read_outbox(spark, tmp_path / "outbox"), "entity_id"
    ) == [(n,) for n in CONTACTABLE_IDS]


def test_follow_streams_from_landing_directory(spark, tmp_path):
    create_dataframe(spark, "logins", [("a", at("2024-06-01"))]).write.parquet(
        str(tmp_path / "landing")
    )
    fallow("follow last_activity", logins=tmp_path / "landing", out_dir=tmp_path)
    assert collect_sorted_rows(LastActivityJob(spark, tmp_path).result()) == [
        ("a", at("2024-06-01"))
    ]


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("", "give --source"),
        ("[polcy]", "unknown section"),
        ('[database]\nadress = "x"', r"bad entry in \[database\]"),
        (
            '[database]\nurl = "x"\npassword_env = "FALLOW_UNSET_IN_TESTS"',
            "which is not set",
        ),
    ],
)
def test_invalid_settings_exit_with_error_message(spark, tmp_path, text, message):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SystemExit, match=message):
        fallow("job stale_entities", settings=tmp_path / "settings.toml")


def test_example_settings_match_defaults(monkeypatch):
    for env_var in ("FALLOW_DATABASE_PASSWORD", "FALLOW_SMTP_PASSWORD"):
        monkeypatch.setenv(env_var, "made-up")
    settings = Settings(REPO_ROOT / "settings.example.toml")
    assert settings.policy(DEFAULT_POLICY.as_of, {}, {}) == DEFAULT_POLICY
    assert settings.database().password == settings.relay().password == "made-up"


def test_every_job_is_listed_and_documented(capsys):
    fallow("list")
    listing = capsys.readouterr().out
    readme = (REPO_ROOT / "README.md").read_text()
    assert [
        name for name in JOBS if name not in listing or f"`{name}`" not in readme
    ] == []
