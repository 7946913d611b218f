"""Tests for notice delivery. Servers, accounts and addresses are fictional, and no mail is sent."""

import smtplib
import sys
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from email import message_from_bytes, policy
from pathlib import Path
from unittest.mock import MagicMock
from uuid import uuid4

import pytest
from pyspark import cloudpickle

from fallow.plans.notices import contact_notices, desk_notices, notice_delivery
from fallow.plans.run import deliver_finished_runs, unwarned_removals
from fallow.sources import mail
from fallow.sources.delivery import deliver
from fallow.sources.snapshots import OUTBOX_SCHEMA, save_ledger, write_outbox
from tests.edge_cases import CONTACTABLE_IDS
from tests.helpers import at, list_files, create_dataframe, collect_sorted_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def notice(
    number: int, to_address: str = "ops@example.org", to_name: str = "Alex Doe"
) -> dict:
    values = (
        number,
        f"n{number}",
        date(2024, 7, 15),
        to_address,
        to_name,
        "noreply@example.org",
        "Registry",
    )
    return dict(
        zip(
            OUTBOX_SCHEMA,
            (*values, "Connection expired", "Dear Zoë,\nplease log in."),
            strict=True,
        )
    )


@dataclass(frozen=True)
class FakeMailServer:
    """Fake transport that writes a file per accepted message and can simulate a crash or deferral."""

    folder: Path
    crash_on: str = ""
    defer: str = ""

    @contextmanager
    def connect(self):
        def send(message):
            notice_id = message["X-Notice-Id"]
            if notice_id == self.crash_on:
                raise ConnectionError("the connection broke")
            if notice_id == self.defer:
                raise mail.MessageRejectedError("mailbox busy", permanent=False)
            (self.folder / f"{notice_id}.{uuid4().hex}.taken").touch()

        yield send

    def taken(self) -> Counter:
        return Counter(path.name.split(".")[0] for path in self.folder.glob("*.taken"))


def test_delivery_resumes_after_crash_without_duplicates(spark, tmp_path):
    outbox = create_dataframe(
        spark, OUTBOX_SCHEMA, [notice(n).values() for n in range(10)]
    ).coalesce(1)
    with pytest.raises(Exception, match="the connection broke"):
        deliver(
            outbox.filter("entity_id = 6"),
            FakeMailServer(tmp_path, crash_on="n6"),
            tmp_path / "state",
        )
    with pytest.raises(Exception, match="the connection broke"):
        deliver(
            outbox,
            FakeMailServer(tmp_path, crash_on="n6"),
            tmp_path / "state",
            connections=1,
        )
    assert 0 < FakeMailServer(tmp_path).taken().total() < 10

    for _ in range(2):
        report = deliver(
            outbox, FakeMailServer(tmp_path), tmp_path / "state", connections=3
        )
        assert collect_sorted_rows(report, "entity_id", "status") == [
            (n, "sent") for n in range(10)
        ]
        assert FakeMailServer(tmp_path).taken() == {f"n{n}": 1 for n in range(10)}


def test_delivery_retries_deferred_but_not_refused_notices(spark, tmp_path):
    outbox = create_dataframe(
        spark,
        OUTBOX_SCHEMA,
        [notice(0).values(), notice(1).values(), notice(2, " ").values()],
    )
    first_report = deliver(
        outbox, FakeMailServer(tmp_path, defer="n1"), tmp_path / "state"
    )
    assert collect_sorted_rows(first_report, "entity_id", "status") == [
        (0, "sent"),
        (1, "deferred"),
        (2, "refused"),
    ]
    retry_report = deliver(outbox, FakeMailServer(tmp_path), tmp_path / "state")
    assert collect_sorted_rows(retry_report, "entity_id", "status") == [
        (0, "sent"),
        (1, "sent"),
        (2, "refused"),
    ]
    assert FakeMailServer(tmp_path).taken() == {"n0": 1, "n1": 1}
    assert not list_files(tmp_path / "state" / "marks")


def test_stored_outbox_rejects_different_recipient_mode(spark, edge_dir, tmp_path):
    assert collect_sorted_rows(
        desk_notices(spark, edge_dir, out_dir=tmp_path), "entity_id"
    ) == [(n,) for n in CONTACTABLE_IDS]
    with pytest.raises(ValueError, match="other premises"):
        contact_notices(spark, edge_dir, out_dir=tmp_path)


def test_delivery_expires_obsolete_notices_and_skips_fully_processed_runs(
    spark, tmp_path
):
    first_run = at("2024-07-01")
    later_run = at("2024-07-08")
    write_outbox(
        create_dataframe(spark, OUTBOX_SCHEMA, [notice(n).values() for n in range(4)]),
        tmp_path / "outbox",
        first_run,
    )
    pending = [(n, "pending", date(2024, 7, 15)) for n in range(4)]
    save_ledger(
        create_dataframe(spark, "warning_ledger", pending),
        tmp_path / "ledger",
        first_run,
    )
    save_ledger(
        create_dataframe(spark, "warning_ledger", [*pending[:2], (2, "removable")]),
        tmp_path / "ledger",
        later_run,
    )

    def run_delivery(day: str, **server_options) -> list[tuple]:
        report = deliver_finished_runs(
            spark, tmp_path, FakeMailServer(tmp_path, **server_options), at(day)
        )
        return collect_sorted_rows(report, "entity_id", "status", "detail")

    obsolete = [
        (2, "expired", "already removable"),
        (3, "expired", "no longer pending"),
    ]
    assert run_delivery("2024-07-14", defer="n1") == [
        (0, "sent", None),
        (1, "deferred", "mailbox busy"),
        *obsolete,
    ]
    assert run_delivery("2024-07-15") == [
        (0, "sent", None),
        (1, "expired", "deadline reached"),
        *obsolete,
    ]
    assert run_delivery("2024-07-16") == []
    assert FakeMailServer(tmp_path).taken() == {"n0": 1}
    assert collect_sorted_rows(
        unwarned_removals(spark, tmp_path), "entity_id", "status"
    ) == [(2, "expired")]


def test_delivery_defaults_to_pickup_directory(spark, edge_dir, tmp_path):
    out_dir = tmp_path / "with space"
    report = notice_delivery(spark, edge_dir, out_dir=out_dir)
    assert collect_sorted_rows(report, "entity_id", "status") == [
        (n, "sent") for n in CONTACTABLE_IDS
    ]
    messages = [
        message_from_bytes(path.read_bytes(), policy=policy.default)
        for path in out_dir.glob("pickup/*.eml")
    ]
    assert len({message["Message-ID"] for message in messages}) == len(CONTACTABLE_IDS)
    assert {message["To"] for message in messages} == {
        "Service Desk <desk@registry.example>"
    }


@pytest.mark.parametrize(
    ("stored", "addresses"),
    [
        (" Ops@Example.org ", ["Ops@Example.org"]),
        (
            "mailto:a@example.org,a@example.org,b@example.org",
            ["a@example.org", "b@example.org"],
        ),
        ("a@example.org\nBcc: b@example.org", []),
        (" ", []),
    ],
)
def test_recipients_are_sanitized(stored, addresses):
    assert mail.recipients(stored) == addresses


@pytest.mark.parametrize(
    "name",
    ['Zoë "Z", Jr.\r\nBcc: spy@example.org', "=?utf-8?q?x=0D=0ABcc:_spy@example.org?="],
)
def test_recipient_name_cannot_inject_headers_or_recipients(name):
    message = message_from_bytes(
        mail.build_message(notice(1, to_name=name)).as_bytes(), policy=policy.default
    )
    assert message["Bcc"] is None
    assert [address.addr_spec for address in message["To"].addresses] == [
        "ops@example.org"
    ]
    assert "Dear Zoë," in message.get_content()


@pytest.mark.parametrize(
    ("security", "client"), [("ssl", "SMTP_SSL"), ("starttls", "SMTP")]
)
def test_relay_authenticates_once_and_classifies_errors_by_smtp_code(
    monkeypatch, tmp_path, security, client
):
    server = MagicMock()
    server.send_message.side_effect = [
        {},
        smtplib.SMTPRecipientsRefused({"ops@example.org": (550, b"unknown")}),
        smtplib.SMTPDataError(451, b"later"),
    ]
    monkeypatch.setattr(smtplib, client, MagicMock(return_value=server))
    relay = mail.SmtpRelay(
        "mail.example.org", security=security, user="robot", password="made-up"
    )
    receipts = list(mail.send_notices(map(notice, range(3)), relay, str(tmp_path)))
    assert [receipt["status"] for receipt in receipts] == [
        "sent",
        "refused",
        "deferred",
    ]
    server.login.assert_called_once_with("robot", "made-up")
    assert server.starttls.called == (security == "starttls")
    assert "made-up" not in repr(relay)
