"""Random adversarial tables, sampled from small pools of edge-case values so that ties and boundaries are common.

All names, addresses and malformed documents are synthetic.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from fallow.policy import DISPLAY_NAME_KEY, ENDPOINT_KEY, MARKER_KEY

RUN_TIME = datetime(2024, 7, 1)
DAY = timedelta(days=1)

# Offsets, in days before the run time, at which a rule's result changes.
BOUNDARY_DAYS = (
    -14,
    -1,
    0,
    1,
    14,
    30,
    46,
    60,
    122,
    150,
    166,
    180,
    182,
    302,
    360,
    365,
    540,
    912,
    1096,
    1103,
)
TIME_OFFSETS = [
    timedelta(microseconds=n)
    for n in (0, 0, 0, -1, 1, 500_000, -1_000_000, 9_000_000_000)
]

SKEWED_ENTITY_NAME = "https://busy.example/sp"
EDGE_CASE_NAMES = (
    None,
    "",
    " ",
    "/",
    "urn:É",
    "urn:é",
    "urn:\U0001f600",
    "urn:￮",
    "a\nb",
    "https://x.example/" * 80,
)
TYPES = ("saml20-sp",) * 12 + (
    "saml20-idp",
    "saml20-idp",
    "SAML20-SP",
    "saml11-sp",
    "oidc10-rp",
    None,
)
STATES = (
    ("testaccepted",) * 10
    + ("prodaccepted",) * 3
    + ("testaccepted ", "test\naccepted", None)
)
REVISION_NUMBERS = (-1, 0, 1, 2, 3, 7, 65_535, 65_536, 200_000)
SLOTS = ("0", "0", "1", "1", "2", "3", "10", "01", "x", "999999999", "1000000000")
CONTACT_TYPES = ("technical",) * 8 + (
    "support",
    "support",
    "Technical",
    " technical",
    "",
    None,
)
TEXTS = (
    "Ann",
    "ann",
    "Émile",
    "O'Neil, Jr.",
    'say "hi"',
    "two\nlines",
    "100%s",
    "\U0001f600",
    "￮",
    "",
    " ",
    None,
)
DEADLINES = (
    date(2024, 7, 1),
    date(2024, 7, 1),
    date(2024, 6, 30),
    date(2024, 7, 2),
    date(2024, 7, 15),
    None,
)
MALFORMED_DOCUMENTS = (
    None,
    "",
    "null",
    " [ ]\n",
    "{}",
    "[1]",
    '"text"',
    '{"1":"01-07-2024"',
    '{"1":"01-07-2024"} x',
    '{"1":"01-07-2024",}',
    "{'1':'01-07-2024'}",
    '{"1":null}',
    '{"1":5,"2":"01-07-2024"}',
    '{"1":{"2":""}}',
    '{"5":"31-02-2024","5":"08-07-2024","6":"08-07-2024","6":"x"}',
    '{"\\u0037":"15-07-2024","":"","8\\n":"15-07-2024","\\"":"\\\\"}',
)


def _random_timestamp(rng: Random, nulls: float = 0.04) -> datetime | None:
    if rng.random() < nulls:
        return None
    days = rng.choice(BOUNDARY_DAYS) if rng.random() < 0.6 else rng.randrange(1200)
    return RUN_TIME - days * DAY + rng.choice(TIME_OFFSETS)


def _random_name_variant(rng: Random, name: str) -> str:
    return rng.choice((name.upper(), f" {name}", f"{name}/", f"{name}// ", f"{name} /"))


def _random_email(rng: Random) -> str | None:
    address = (
        "desk@host.example"
        if rng.random() < 0.1
        else f"person{rng.randrange(160)}@example.org"
    )
    return rng.choice(
        (address,) * 8
        + (address.upper(), f" {address} ", f"mailto:{address}", "", " ", "none", None)
    )


def _random_attributes(rng: Random) -> list[tuple[str, str | None]]:
    pairs = [
        (DISPLAY_NAME_KEY, rng.choice(TEXTS)),
        (
            ENDPOINT_KEY,
            rng.choice(
                (
                    "https://example.org/acs",
                    "https://example.org/acs",
                    "",
                    "",
                    " ",
                    None,
                )
            ),
        ),
        ("description:en", rng.choice(TEXTS)),
    ]
    if rng.random() < 0.2:
        pairs.append(
            (MARKER_KEY, rng.choice(("https://example.org/app", "", " ", None)))
        )
    for slot in dict.fromkeys(rng.sample(SLOTS, rng.randrange(6))):
        pairs += [
            (f"contacts:{slot}:contactType", rng.choice(CONTACT_TYPES)),
            (f"contacts:{slot}:emailAddress", _random_email(rng)),
            (f"contacts:{slot}:givenName", rng.choice(TEXTS)),
            (
                f"contacts:{slot}:{rng.choice(('surName', 'surName', 'surname', 'surName\n'))}",
                rng.choice(TEXTS),
            ),
        ]
    pairs = [pair for pair in pairs if rng.random() < 0.93]
    return pairs + [
        (key, rng.choice((value, *TEXTS[-4:])))
        for key, value in pairs
        if rng.random() < 0.07
    ]


def _generate_registry_tables(rng: Random, names: list[str]) -> dict[str, list[tuple]]:
    def random_name() -> str | None:
        return rng.choice(
            rng.choice((names,) * 12 + (EDGE_CASE_NAMES, [SKEWED_ENTITY_NAME]))
        )

    entities, revisions, attributes = [], [], []
    for entity_id in [
        *range(-3, 150),
        *range(990, 1010),
        -1000,
        -1001,
        10**17 + 1,
        10**17 + 999,
    ]:
        name = random_name()
        revision_numbers = rng.sample(
            REVISION_NUMBERS, rng.choice((0, 1, 1, 1, 2, 2, 3, 3, 4, 9))
        )
        current_revision = (
            rng.choice(revision_numbers)
            if revision_numbers and rng.random() < 0.95
            else rng.choice((None, 5))
        )
        if rng.random() < 0.95:
            entities.append((entity_id, current_revision, name, _random_timestamp(rng)))
        for revision in revision_numbers:
            uri = name if rng.random() < 0.85 else random_name()
            revisions.append(
                (
                    entity_id,
                    revision,
                    uri,
                    rng.choice(TYPES),
                    rng.choice(STATES),
                    _random_timestamp(rng),
                )
            )
        pairs = _random_attributes(rng)
        for revision in [*revision_numbers, *[5] * (rng.random() < 0.1)]:
            pairs = pairs if rng.random() < 0.5 else _random_attributes(rng)
            attributes += [
                (entity_id, revision, key, value, _random_timestamp(rng))
                for key, value in pairs
            ]
    return {
        "entities": entities,
        "revisions": revisions,
        "entity_attributes": attributes,
    }


def _generate_logins(rng: Random, names: list[str]) -> list[tuple]:
    def make_login(
        name: str | None, login_at: datetime | None, user_id: int | None
    ) -> tuple:
        delay = rng.choice((0, 0, 0, 1, 7, 30, 200)) * DAY + rng.choice(TIME_OFFSETS)
        received_at = None if rng.random() < 0.1 else (login_at or RUN_TIME) + delay
        return (
            name,
            login_at,
            rng.choice([*names[: rng.choice((4, 4, 4, 100))], None]),
            user_id,
            received_at,
        )

    rows = []
    for name in [*names, *EDGE_CASE_NAMES]:
        if rng.random() < 0.1:
            jitter = rng.choices((0,) * 8 + (0.5, 60, 61), k=rng.randrange(7, 13))
            login_times = [
                RUN_TIME - timedelta(weeks=week, days=1, seconds=offset)
                for week, offset in enumerate(jitter)
            ]
            rows += [
                make_login(name, login_at, rng.choice((7, 7, None)))
                for login_at in login_times
            ]
            continue
        for _ in range(rng.choice((0, 0, 1, 1, 1, 2, 2, 3, 6, 25))):
            rows.append(
                make_login(name, _random_timestamp(rng), rng.choice((None, *range(8))))
            )
        for _ in range(rng.choice((0, 0, 1, 4)) if name else 0):
            rows.append(
                make_login(_random_name_variant(rng, name), _random_timestamp(rng), 1)
            )
    rows += [
        make_login(SKEWED_ENTITY_NAME, _random_timestamp(rng), rng.randrange(300))
        for _ in range(len(rows) // 2)
    ]
    rows += rng.sample(rows, 60) + [
        (*row[:4], _random_timestamp(rng)) for row in rng.sample(rows, 60)
    ]
    rng.shuffle(rows)
    return rows


def _generate_state_tables(
    rng: Random, entity_ids: list[int]
) -> dict[str, list[tuple]]:
    ledger = [
        (
            entity_id,
            rng.choice(("pending", "pending", "removable")),
            rng.choice(DEADLINES),
        )
        for entity_id in rng.sample(entity_ids, 70)
    ]
    notices = []
    for entity_id in rng.choices(entity_ids, k=160):
        sent_at = _random_timestamp(rng, nulls=0)
        deadline = rng.choice(
            (sent_at.date() + rng.choice((14, 14, 200, 0, -3)) * DAY,) * 3
            + DEADLINES[3:5]
        )
        for attempt in range(rng.choice((1, 1, 2))):
            mode = rng.choice(("desk", "contact", None))
            notices.append(
                (
                    len(notices),
                    entity_id,
                    sent_at + attempt * rng.choice(TIME_OFFSETS),
                    deadline,
                    mode,
                    None,
                )
            )

    def random_document() -> str:
        keys = [
            rng.choice((f"{n}",) * 6 + (f"00{n}", f"{n} ", "9" * 19, "٣"))
            for n in rng.sample(entity_ids, 6)
        ]
        values = (
            "01-07-2024",
            "08-07-2024",
            "10-06-2024",
            "29-02-2024",
            "29-02-2023",
            "1-7-2024",
            "08-07-2024 ",
            "",
        )
        return json.dumps(
            {key: rng.choice(values) for key in keys}, indent=rng.choice((None, 2))
        )

    documents = [("pending", text) for text in MALFORMED_DOCUMENTS] + [
        ("removable", "[]"),
        ("removable", "{"),
    ]
    documents += [
        (rng.choice(("pending", "pending", "removable")), random_document())
        for _ in range(16)
    ]
    return {
        "warning_ledger": ledger,
        "sent_notices": notices + rng.sample(notices, 10),
        "state_files": [(file_id, *entry) for file_id, entry in enumerate(documents)],
    }


def generate_adversarial_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables. One skewed name has a third of the logins and is shared by several entities."""
    rng = Random(seed)
    names = [f"https://service{index}.example/sp" for index in range(130)]
    names += [_random_name_variant(rng, name) for name in names[:25]]
    registry = _generate_registry_tables(rng, names)
    run_days = (200, 186, 180, 179, 166, 166, 150, 60, 46, 31, 14, 0, 0)
    return {
        **registry,
        **_generate_state_tables(
            rng, sorted({row[0] for row in registry["revisions"]})
        ),
        "logins": _generate_logins(rng, names),
        "run_calendar": [
            (run_id, RUN_TIME - days * DAY + rng.choice(TIME_OFFSETS))
            for run_id, days in enumerate(run_days)
        ],
        "run_policies": [
            (1, "saml20-sp", "testaccepted", 180, 60, 14),
            (2, "saml__-sp", "test%accepted", 0, 0, 0),
            (3, "%", "____accepted_", 365, 122, 30),
            (4, "saml2.-sp", "%", 30, 30, 7),
        ],
    }
