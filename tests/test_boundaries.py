"""Boundary tests for the reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from fallow.plans import (
    audit,
    collation,
    contacts,
    ledger,
    login_log,
    names,
    networks,
    notices,
    outcomes,
    registry,
    scenarios,
    silences,
    usage,
)
from fallow.policy import DEFAULT_POLICY, DISPLAY_NAME_KEY, ENDPOINT_KEY, MARKER_KEY
from tests.helpers import at, collect_sorted_rows, write_tables

NOW = DEFAULT_POLICY.as_of
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)
LONG_AGO = at("2020-01-01")
SP = "saml20-sp"
IDP = "saml20-idp"
TEST = "testaccepted"
PROD = "prodaccepted"


def days_ago(days: int) -> datetime:
    return NOW - days * DAY


def service(entity_id, *used, created=LONG_AGO, name="", kind=SP, state=TEST) -> dict:
    """Build rows for an entity (named ``s<id>`` by default) with a single revision 0 and logins at the given times."""
    name = f"s{entity_id}" if name == "" else name
    return {
        "entities": [(entity_id, 0, name, created)],
        "revisions": [(entity_id, 0, name, kind, state, created)],
        "logins": [(name, login_at, None, None, login_at) for login_at in used],
    }


def attributes(entity_id, *pairs, revision=0, written=LONG_AGO) -> dict:
    return {
        "entity_attributes": [
            (entity_id, revision, key, value, written) for key, value in pairs
        ]
    }


def contact(entity_id, email="ops@x", kind="technical", slot=0) -> dict:
    return attributes(
        entity_id,
        (f"contacts:{slot}:emailAddress", email),
        (f"contacts:{slot}:contactType", kind),
    )


def build_oauth_client_attributes(entity_id, written=LONG_AGO) -> dict:
    return attributes(entity_id, (MARKER_KEY, ""), (ENDPOINT_KEY, ""), written=written)


@pytest.fixture
def source(tmp_path):
    """Return a function that writes rows, keyed by table name in dicts or keyword arguments, to one source directory."""

    def write_source(*datasets: dict, **extra_rows) -> str:
        datasets = (*datasets, extra_rows)
        table_names = {name for dataset in datasets for name in dataset}
        return write_tables(
            tmp_path,
            {
                name: [row for dataset in datasets for row in dataset.get(name, [])]
                for name in table_names
            },
        )

    return write_source


@pytest.fixture
def judged(source) -> str:
    """Write one entity per verdict, with timestamps exactly on a cutoff or one microsecond past it where relevant."""
    return source(
        service(2, state=None),
        service(3, days_ago(180)),
        service(4, created=days_ago(60)),
        service(5),
        build_oauth_client_attributes(5),
        service(6, created=days_ago(60) - TICK),
        service(7, days_ago(180) - TICK),
        contact(7),
        service(8, days_ago(1), NOW),
        contact(8),
        entities=[(1, 9, "s1", LONG_AGO)],
        warning_ledger=[(7, "pending")],
    )


def test_entity_verdicts(spark, judged):
    verdicts = "no_current_revision out_of_scope active in_grace exempt unreachable already_listed to_warn".split()
    assert collect_sorted_rows(
        audit.entity_verdicts(spark, judged), "entity_id", "verdict"
    ) == list(enumerate(verdicts, start=1))


def test_dormancy_rollup(spark, judged):
    assert collect_sorted_rows(audit.dormancy_rollup(spark, judged)) == [
        ("state", None, None, 1, 0, 1, 0, 1),
        ("state", None, TEST, 6, 1, 3, 1, 3),
        ("total", None, None, 7, 1, 4, 1, 4),
        ("type", SP, None, 7, 1, 4, 1, 4),
        ("type_state", SP, None, 1, 0, 1, 0, 1),
        ("type_state", SP, TEST, 6, 1, 3, 1, 3),
    ]


def test_threshold_sweep(spark, judged):
    counts = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(scenarios.threshold_sweep(spark, judged))
    }
    assert len(counts) == 30
    assert [counts[90, 30], counts[180, 60], counts[270, 90]] == [
        (2, 3, 2),
        (1, 2, 2),
        (0, 1, 1),
    ]


def test_candidates_at_past_time(spark, source):
    as_of = at("2024-03-01")
    source_dir = source(
        service(1, as_of - 180 * DAY),
        service(2, as_of - 180 * DAY - TICK),
        service(3),
        build_oauth_client_attributes(3, written=as_of),
        service(4),
        build_oauth_client_attributes(4, written=as_of - TICK),
        service(5),
        revisions=[(2, 1, "s2", SP, PROD, as_of), (5, 1, "s5", SP, PROD, as_of - TICK)],
        logins=[("s3", as_of - DAY, None, None, as_of)],
    )
    expected = [(2, 0, as_of - 180 * DAY - TICK, "stale"), (3, 0, None, "never_used")]
    assert (
        collect_sorted_rows(scenarios.candidates_at_past_time(spark, source_dir))
        == expected
    )


def test_upcoming_expiries(spark, source):
    used_services = [
        service(1, days_ago(180) - TICK),
        service(2, days_ago(180), NOW),
        service(3, days_ago(150) - TICK),
        service(4, days_ago(150)),
    ]
    source_dir = source(
        *used_services,
        contact(2),
        service(5, created=days_ago(50)),
        service(6, created=None),
    )
    assert collect_sorted_rows(scenarios.upcoming_expiries(spark, source_dir)) == [
        (2, "stale", NOW, "ops@x"),
        (3, "stale", NOW + 30 * DAY - TICK, None),
        (5, "never_used", NOW + 10 * DAY, None),
    ]


def test_dormant_identity_providers(spark, source):
    providers = [
        service(n, kind=IDP, state=state)
        for n, state in enumerate([TEST, PROD, PROD, "retired"])
    ]
    stale_logins = [
        (name, days_ago(180) - TICK, "s1") for name in ("a", "a", "b", None)
    ]
    source_dir = source(
        *providers, logins=[("a", days_ago(180), "s0"), *stale_logins, ("a", NOW, "s2")]
    )
    expected = [
        (1, PROD, "stale", days_ago(180) - TICK, 2),
        (2, PROD, "never_used", None, 0),
    ]
    assert (
        collect_sorted_rows(scenarios.dormant_identity_providers(spark, source_dir))
        == expected
    )


def test_case_sensitive_verdicts(spark, source):
    services = [
        service(1),
        service(2),
        service(3),
        service(4, state="TestAccepted"),
        service(5),
    ]
    source_dir = source(
        *services,
        contact(1, " "),
        contact(2, kind="Technical "),
        logins=[("S3 ", days_ago(1))],
    )
    assert collect_sorted_rows(
        collation.case_sensitive_verdicts(spark, source_dir)
    ) == [
        (1, "to_warn", "unreachable"),
        (2, "unreachable", "to_warn"),
        (3, "unreachable", "active"),
        (4, "out_of_scope", "unreachable"),
    ]


def test_contact_digest(spark, source):
    emails = {9: " A@x ", 10: "a@X", 11: "a@x", 12: " ", 13: "É@x"}
    services = [service(9, days_ago(200)), *map(service, range(10, 14))]
    source_dir = source(
        *services,
        *map(contact, emails, emails.values()),
        warning_ledger=[(11, "removable")],
    )
    expected = [("", 1, 0, 1, "12"), ("a@x", 2, 1, 1, "9,10"), ("É@x", 1, 0, 1, "13")]
    assert collect_sorted_rows(notices.contact_digest(spark, source_dir)) == expected


def test_contacts_are_sorted_and_numbered(spark, source):
    services = [
        service(1),
        service(2),
        service(3),
        service(4),
        service(5, state=PROD),
        service(6, kind=None),
    ]
    display_names = [
        attributes(n, (DISPLAY_NAME_KEY, name))
        for n, name in ((1, "a"), (2, "Z"), (3, "a"), (5, "z"))
    ]
    source_dir = source(
        *services, *display_names, *map(contact, range(1, 7)), service(7)
    )
    expected_order = [6, 5, 4, 2, 1, 3]
    assert [
        row.entity_id for row in contacts.sorted_contacts(spark, source_dir).collect()
    ] == expected_order
    assert collect_sorted_rows(
        contacts.contact_directory(spark, source_dir), "list_position", "entity_id"
    ) == list(enumerate(expected_order, 1))


def test_unreachable_candidates(spark, source):
    invalid_contacts = [
        contact(2, slot=3),
        contact(3, ""),
        contact(4, kind=" Technical"),
        contact(5, "nobody", "support"),
    ]
    source_dir = source(
        *map(service, range(1, 7)),
        *invalid_contacts,
        contact(5, "b@x", "billing", slot=1),
        contact(6, slot=2),
    )
    assert collect_sorted_rows(
        contacts.unreachable_candidates(spark, source_dir),
        "entity_id",
        "cause",
        "other_email",
    ) == [
        (1, "no_contacts", None),
        (2, "slot_too_high", "ops@x"),
        (3, "missing_email", None),
        (4, "garbled_type", "ops@x"),
        (5, "no_technical", "b@x"),
    ]


def test_ledger_audit(spark, source):
    today, yesterday = NOW.date(), days_ago(1).date()
    entries = [
        (1, "pending", today),
        (2, "pending", yesterday),
        (3, "pending", None),
        (4, "removable", None),
    ]
    sent_notices = [(n, n, days_ago(14), today) for n in (1, 1, 2, 3)]
    source_dir = source(
        *map(service, (1, 2, 3)), warning_ledger=entries, sent_notices=sent_notices
    )
    expected = [
        (2, "deadline_differs"),
        (2, "overdue"),
        (3, "no_deadline"),
        (4, "never_notified"),
        (4, "unregistered"),
    ]
    assert (
        collect_sorted_rows(
            ledger.ledger_audit(spark, source_dir), "entity_id", "problem"
        )
        == expected
    )


def test_notice_outcomes(spark, source):
    sent_at, deadline = days_ago(20), days_ago(6)
    sent_notices = [(n, n, sent_at, deadline.date()) for n in (1, 2, 5)] + [
        (6, 1, sent_at + DAY, deadline.date())
    ]
    sent_notices += [(3, 3, sent_at, NOW.date()), (4, 4, sent_at, days_ago(-1).date())]
    source_dir = source(
        service(1, sent_at, deadline - TICK),
        service(2, deadline),
        service(3, NOW),
        service(4),
        sent_notices=sent_notices,
    )
    assert collect_sorted_rows(
        outcomes.notice_outcomes(spark, source_dir).drop("deadline")
    ) == [
        (1, sent_at, deadline - TICK, "in_time"),
        (2, sent_at, deadline, "late"),
        (3, sent_at, None, "ignored"),
        (4, sent_at, None, "open"),
        (5, sent_at, None, "unregistered"),
    ]


def test_mistaken_notices(spark, source):
    sent_at = days_ago(20)
    deadline = days_ago(6).date()
    logins = [
        (f"s{n}", days_ago(200), None, None, received_at)
        for n, received_at in ((1, sent_at), (1, sent_at), (2, sent_at + TICK))
    ]
    logins += [("s3", sent_at - TICK), ("s4", days_ago(200) - TICK), ("s4", sent_at)]
    source_dir = source(
        *map(service, range(1, 5)),
        logins=logins,
        sent_notices=[(n, n, sent_at, deadline) for n in range(1, 5)],
    )
    assert collect_sorted_rows(outcomes.mistaken_notices(spark, source_dir)) == [
        (1, deadline, sent_at, 2, days_ago(200), sent_at, "already_logged"),
        (2, deadline, sent_at, 1, days_ago(200), sent_at + TICK, "late_arrival"),
        (3, deadline, sent_at, 1, sent_at - TICK, None, "unknown"),
    ]


def test_removal_impact(spark, source):
    logins = [("a", days_ago(365), "idp", 1)] * 2 + [
        ("a", days_ago(1), "idp", None),
        ("a", days_ago(1), None, 2),
    ]
    logins += [("a", days_ago(365) - TICK, "idp", 3), ("a", NOW, "idp", 4)]
    entries = [(1, "pending"), (2, "pending"), (3, "removable")]
    source_dir = source(
        *(service(n, name="a") for n in range(1, 5)),
        logins=logins,
        warning_ledger=entries,
    )
    expected = [("idp", "pending", 2, 1, 3), ("idp", "removable", 1, 1, 3)]
    assert collect_sorted_rows(outcomes.removal_impact(spark, source_dir)) == expected


@pytest.fixture
def revised(source) -> str:
    """Write an entity with current revision 0, a later revision 2, and orphaned attributes for a missing revision 1."""
    name_key = DISPLAY_NAME_KEY
    return source(
        service(1),
        service(2),
        attributes(
            1,
            (name_key, "b"),
            (name_key, "B"),
            (name_key, "b"),
            (name_key, None),
            (MARKER_KEY, None),
            ("gone", ""),
        ),
        attributes(1, ("stray", None), ("stray", None), revision=1),
        attributes(1, (name_key, "B,b,b"), (MARKER_KEY, ""), ("new", None), revision=2),
        revisions=[(1, 2, "s1", SP, PROD)],
    )


def test_current_profiles(spark, revised):
    assert collect_sorted_rows(registry.current_profiles(spark, revised)) == [
        (1, "s1", 0, "s1", SP, TEST, 1, "B,b,b", None, None, 3),
        (2, "s2", 0, "s2", SP, TEST, 0, None, None, None, 0),
    ]


def test_attribute_conflicts(spark, revised):
    expected = [
        (1, 0, DISPLAY_NAME_KEY, 4, 3, "B,b,b", True),
        (1, 1, "stray", 2, 1, None, False),
    ]
    assert collect_sorted_rows(registry.attribute_conflicts(spark, revised)) == expected


def test_attribute_changes(spark, revised):
    assert collect_sorted_rows(registry.attribute_changes(spark, revised)) == [
        (1, 2, MARKER_KEY, 0, "changed", None, ""),
        (1, 2, "gone", 0, "removed", "", None),
        (1, 2, "new", 0, "added", None, None),
    ]


def test_registry_integrity(spark, source):
    entities = [(2, 0, "s1", None), (3, None, "", LONG_AGO), (4, 0, "", LONG_AGO)]
    orphans = attributes(1, ("k", "v"), ("k", "v"), revision=7)
    revisions = [(2, 0, "S1"), (4, 0), (9, 0), (9, 1)]
    source_dir = source(
        service(1), service(5), orphans, entities=entities, revisions=revisions
    )
    assert collect_sorted_rows(registry.registry_integrity(spark, source_dir)) == [
        (1, "orphan_attributes", 2),
        (1, "shared_name", 1),
        (2, "missing_created_at", 1),
        (2, "shared_name", 1),
        (2, "uri_differs", 1),
        (3, "dangling_pointer", 1),
        (3, "missing_name", 1),
        (4, "missing_name", 1),
        (9, "orphan_revisions", 2),
    ]


def test_service_lineages(spark, source):
    renames = [
        (3, 1, "old"),
        (2, 1, "old"),
        (2, 2, "s1"),
        (1, 1, ""),
        (4, 1, ""),
        (9, 0, "s1"),
        (9, 1, "s5"),
    ]
    services = [
        service(1, NOW),
        service(2),
        service(3),
        service(4, name=None),
        service(5),
    ]
    source_dir = source(*services, revisions=renames, logins=[("old", days_ago(3))])
    expected = [
        *((n, 1, 3, 4, days_ago(3)) for n in (1, 2, 3)),
        (4, 4, 1, 0, None),
        (5, 5, 1, 1, None),
    ]
    assert collect_sorted_rows(networks.service_lineages(spark, source_dir)) == expected


@pytest.fixture
def linked(source) -> str:
    """Write entities linked 1 - 2 - {3, 4} by shared emails, where 3 and 4 are contactable; 5 and 6 are isolated."""
    support_rows = [
        (1, " A@x", 0),
        (2, "a@x", 0),
        (2, "b@x", 2),
        (5, "c@x", 0),
        (5, "b@x", 3),
        (5, "-", 1),
        (6, "-", 0),
    ]
    support_contacts = [
        contact(n, email, "support", slot) for n, email, slot in support_rows
    ]
    return source(
        *map(service, (1, 2, 3, 5, 6)),
        service(4, days_ago(1)),
        *support_contacts,
        contact(3, "B@x"),
        contact(4, "b@x"),
    )


def test_owner_groups(spark, linked):
    assert collect_sorted_rows(networks.owner_groups(spark, linked)) == [
        (1, 4, 2, 3, False),
        (5, 1, 1, 1, True),
    ]


def test_fallback_contacts(spark, linked):
    expected = [
        (1, 2, 3, "B@x"),
        (2, 1, 3, "B@x"),
        (5, None, None, None),
        (6, None, None, None),
    ]
    assert collect_sorted_rows(networks.fallback_contacts(spark, linked)) == expected


def test_login_log_health(spark, source):
    peak_day_logins = [("a", days_ago(15), None, None, days_ago(14))] * 15 + [
        (None, days_ago(15), None, None, days_ago(14) + TICK)
    ]
    source_dir = source(
        logins=[*peak_day_logins, ("a", days_ago(8)), ("a", NOW - TICK), ("a", NOW)]
    )
    daily_rows = collect_sorted_rows(login_log.login_log_health(spark, source_dir))
    assert (len(daily_rows), daily_rows[0]) == (
        1096,
        (date(2021, 7, 1), 0, 0, 0, 0, False),
    )
    assert [row[1:] for row in daily_rows[-15::7]] == [
        (16, 1, 1, 0, False),
        (1, 1, 0, 4, False),
        (1, 1, 0, 4.25, True),
    ]


def test_misspelled_name_activity(spark, source):
    logins = [
        (" S1// ", days_ago(180)),
        ("S1", days_ago(2)),
        ("S1", days_ago(2)),
        ("S1", NOW),
        ("s1 /", days_ago(1)),
        ("É", days_ago(1)),
    ]
    source_dir = source(
        service(1),
        service(2, name="é"),
        service(3, name="/"),
        logins=[*logins, (" ", days_ago(1))],
    )
    assert collect_sorted_rows(names.misspelled_name_activity(spark, source_dir)) == [
        (1, "never_used", 2, 3, days_ago(2))
    ]


def test_other_uri_activity(spark, source):
    revisions = [
        (1, revision, uri)
        for revision, uri in enumerate(["old", "old", "s2", ""], start=1)
    ]
    logins = [
        ("old", days_ago(180)),
        ("old", days_ago(180) - TICK),
        ("old", NOW),
        ("", days_ago(1)),
    ]
    source_dir = source(
        service(1),
        service(2, days_ago(5), days_ago(5)),
        revisions=revisions,
        logins=logins,
    )
    expected = [(1, "old", 1, days_ago(180), False), (1, "s2", 2, days_ago(5), True)]
    assert collect_sorted_rows(names.other_uri_activity(spark, source_dir)) == expected


def test_unregistered_login_names(spark, source):
    logins = [
        ("S1", days_ago(9)),
        ("S1", days_ago(-1)),
        ("S1", None),
        ("", None),
        (None, days_ago(1)),
    ]
    source_dir = source(
        service(1, days_ago(1)), revisions=[(8, 0, "S1"), (7, 3, "S1")], logins=logins
    )
    expected = [("", 1, None, None, None), ("S1", 3, days_ago(9), days_ago(-1), 7)]
    assert (
        collect_sorted_rows(names.unregistered_login_names(spark, source_dir))
        == expected
    )


def test_dormancy_trend(spark, source):
    services = [
        service(1, days_ago(180)),
        service(2, days_ago(180) - TICK),
        service(3, days_ago(300), NOW - TICK),
    ]
    source_dir = source(
        *services,
        service(4, NOW, created=days_ago(61)),
        service(5, created=days_ago(30)),
        service(6, created=None),
    )
    monthly_rows = collect_sorted_rows(usage.dormancy_trend(spark, source_dir))
    assert (len(monthly_rows), monthly_rows[0]) == (
        31,
        (date(2022, 1, 1), 0, 0, 3, 0, 0),
    )
    assert monthly_rows[-2:] == [
        (date(2024, 6, 1), 2, 1, 0, 1, 0),
        (date(2024, 7, 1), 2, 1, 1, 1, 1),
    ]


def test_registration_cohorts(spark, source):
    april, june = at("2024-04-01"), at("2024-06-01")
    cohort = [
        service(1, april, june, june, created=april + 9 * DAY),
        service(2, NOW - TICK, created=april),
    ]
    source_dir = source(*cohort, service(3, june), service(4, created=NOW))
    expected = [
        (april.date(), 0, 2, 1, 0.5),
        (april.date(), 1, 2, 0, 0),
        (april.date(), 2, 2, 2, 1),
    ]
    assert (
        collect_sorted_rows(usage.registration_cohorts(spark, source_dir)) == expected
    )


def test_time_to_first_login(spark, source):
    created_at = at("2024-02-01")
    second = timedelta(seconds=1)
    delays = [0 * DAY, 60 * DAY + second - TICK, 60 * DAY + second, -TICK]
    services = [
        service(n, created_at + delay, created=created_at)
        for n, delay in enumerate(delays)
    ]
    source_dir = source(*services, service(9, NOW, created=days_ago(1)))
    expected = [
        (date(2024, 1, 1), 4, 3, 2, 5_184_000, 5_184_001),
        (date(2024, 4, 1), 1, 0, 0, None, None),
    ]
    assert collect_sorted_rows(usage.time_to_first_login(spark, source_dir)) == expected


def test_busiest_test_services(spark, source):
    logins = [
        ("s12", days_ago(1), None, 7),
        ("s11", days_ago(1)),
        ("s11", days_ago(1)),
        (None, days_ago(1)),
        ("s10", NOW, None, 7),
    ]
    source_dir = source(*(service(n, days_ago(2)) for n in range(1, 13)), logins=logins)
    expected = [
        (1, 12, 1, 2, 2 / 16),
        (2, 11, 0, 3, 3 / 16),
        *((n + 2, n, 0, 1, 1 / 16) for n in range(1, 9)),
    ]
    assert collect_sorted_rows(usage.busiest_test_services(spark, source_dir)) == [
        (date(2024, 6, 1), *row) for row in expected
    ]


def test_usage_trend_fit(spark, source):
    start = at("2024-01-01")
    weekly_logins = [start + 7 * week * DAY for week in range(26)]
    source_dir = source(
        service(1, start),
        service(2, NOW - TICK),
        service(3, *weekly_logins),
        service(4, start - TICK, NOW),
    )
    # A login in the first or last week is 12.5 weeks from the mean, and the sum of squared deviations is 1462.5.
    expected = [
        (1, 1, -0.008547, 0.145299, True),
        (2, 1, 0.008547, -0.068376, False),
        (3, 26, 0, 1, False),
    ]
    assert collect_sorted_rows(usage.usage_trend_fit(spark, source_dir)) == expected


def test_logins_by_revision(spark, source):
    later_revisions = [
        (1, 1, "", SP, "tied", days_ago(5)),
        (1, 2, "", SP, PROD, days_ago(5)),
        (1, 3, "", SP, "undated", None),
    ]
    used_service = service(
        1,
        days_ago(9) - TICK,
        days_ago(9),
        days_ago(5) - TICK,
        days_ago(5),
        days_ago(5),
        None,
        created=days_ago(9),
    )
    expected = [
        (1, 0, TEST, 2, days_ago(9), days_ago(5) - TICK),
        (1, 2, PROD, 2, days_ago(5), days_ago(5)),
    ]
    assert (
        collect_sorted_rows(
            usage.logins_by_revision(
                spark, source(used_service, revisions=later_revisions)
            )
        )
        == expected
    )


def test_idle_gaps(spark, source):
    source_dir = source(
        service(
            1, days_ago(900), days_ago(720), days_ago(720), days_ago(540) + TICK, NOW
        )
    )
    assert collect_sorted_rows(silences.idle_gaps(spark, source_dir)) == [
        (1, days_ago(720), days_ago(540) + TICK, 180)
    ]


def test_keep_alive_services(spark, source):
    def build_logins(
        name: str, gap_seconds: list[int], last_user: int | None = None
    ) -> list[tuple]:
        login_times = [
            days_ago(9) + timedelta(seconds=sum(gap_seconds[:count]))
            for count in range(len(gap_seconds) + 1)
        ]
        return [
            (name, login_at, None, last_user if login_at == login_times[-1] else 7)
            for login_at in login_times
        ]

    logins = build_logins("s1", [600] * 7 + [660, 661, 9]) * 2 + build_logins(
        "s2", [600] * 7 + [661, 661, 9]
    )
    logins += (
        build_logins("s3", [600] * 6)
        + build_logins("s4", [600] * 7, last_user=8)
        + build_logins("s5", [600] * 7)
    )
    source_dir = source(*map(service, range(1, 6)), logins=logins)
    assert collect_sorted_rows(silences.keep_alive_services(spark, source_dir)) == [
        (1, 7, 11, 600, 8),
        (5, 7, 8, 600, 7),
    ]


def test_approx_login_gap_quantiles(spark, source):
    login_times = [
        days_ago(9) + timedelta(seconds=sum(range(count))) for count in range(1, 12)
    ]
    source_dir = source(
        service(1, *login_times, *login_times, NOW), service(2, days_ago(1), state=PROD)
    )
    expected = [
        (TEST, 500, 10, 5),
        (TEST, 900, 10, 9),
        (TEST, 990, 10, 10),
        (TEST, 999, 10, 10),
    ]
    assert (
        collect_sorted_rows(silences.approx_login_gap_quantiles(spark, source_dir))
        == expected
    )


def test_return_survival_curve(spark, source):
    # Idle periods of 1 and 3 days end in a login; those of 3 and 2 days are right-censored.
    source_dir = source(
        service(1, days_ago(6) - TICK, days_ago(6), days_ago(6), days_ago(3)),
        service(2, days_ago(2), NOW),
    )
    expected = [(1, 4, 1, pytest.approx(3 / 4)), (3, 2, 1, pytest.approx(3 / 8))]
    assert (
        collect_sorted_rows(silences.return_survival_curve(spark, source_dir))
        == expected
    )
