"""A handwritten registry in which each entity differs from a baseline stale service in one respect.

The run date is 2024-07-01, so the idle cutoff is 2024-01-03 and the grace period cutoff is 2024-05-02.
All names and addresses are synthetic.
"""

from dataclasses import dataclass

from fallow.policy import ENDPOINT_KEY, MARKER_KEY
from tests.helpers import at

TEST = ("saml20-sp", "testaccepted")
PRODUCTION = ("saml20-sp", "prodaccepted")


def contact(
    slot: int, kind: str = "technical", email: str = "ops@example.org"
) -> tuple:
    """Return the attribute rows of a complete contact in revision 1."""
    fields = {
        "contactType": kind,
        "emailAddress": email,
        "givenName": "Alex",
        "surName": "Doe",
    }
    return tuple(
        (1, f"contacts:{slot}:{field}", value) for field, value in fields.items()
    )


ENDPOINT = (1, ENDPOINT_KEY, "https://example.org/acs")
BLANK_ENDPOINT = (1, ENDPOINT_KEY, "")


@dataclass(frozen=True)
class EdgeCase:
    """A test entity with its expected ``reason`` and contact ``slot`` under the default policy."""

    about: str
    reason: str | None
    slot: int | None
    logins: tuple = ("2023-06-01",)
    created_at: str = "2023-01-01"
    pointer: int = 1
    revisions: tuple = ((1, *TEST),)
    attributes: tuple = (ENDPOINT,)
    contacts: tuple = contact(0)
    logged_as: str | None = None


CASES = dict(
    enumerate(
        [
            EdgeCase("plain", "stale", 0),
            EdgeCase("recent login", None, None, logins=("2023-06-01", "2024-06-30")),
            EdgeCase("login on the cutoff", None, None, logins=("2024-01-03",)),
            EdgeCase(
                "login just before the cutoff",
                "stale",
                0,
                logins=("2024-01-02 23:59:59.999999",),
            ),
            EdgeCase("no logins", "never_used", 0, logins=()),
            EdgeCase(
                "registered on the grace cutoff",
                None,
                None,
                logins=(),
                created_at="2024-05-02",
            ),
            EdgeCase("young with old logins", "stale", 0, created_at="2024-06-20"),
            EdgeCase(
                "login after the run",
                "never_used",
                0,
                logins=("2023-06-01", "2024-07-02"),
            ),
            EdgeCase("login without a time", "never_used", 0, logins=(None,)),
            EdgeCase(
                "moved to production",
                None,
                None,
                revisions=((0, *TEST), (1, *PRODUCTION)),
            ),
            EdgeCase(
                "higher revision not pointed to",
                "stale",
                0,
                revisions=((1, *TEST), (2, *PRODUCTION)),
            ),
            EdgeCase(
                "identity provider",
                None,
                None,
                revisions=((1, "saml20-idp", "testaccepted"),),
            ),
            EdgeCase(
                "OAuth client",
                None,
                None,
                attributes=(BLANK_ENDPOINT, (1, MARKER_KEY, "https://example.org/app")),
            ),
            EdgeCase(
                "empty marker",
                None,
                None,
                attributes=(BLANK_ENDPOINT, (1, MARKER_KEY, "")),
            ),
            EdgeCase(
                "null marker",
                "stale",
                0,
                attributes=(BLANK_ENDPOINT, (1, MARKER_KEY, None)),
            ),
            EdgeCase(
                "old marker",
                None,
                None,
                attributes=(BLANK_ENDPOINT, (0, MARKER_KEY, "https://example.org/app")),
            ),
            EdgeCase(
                "marker without endpoint",
                "stale",
                0,
                attributes=((1, MARKER_KEY, "https://example.org/app"),),
            ),
            EdgeCase(
                "support contact first",
                "stale",
                1,
                contacts=contact(0, "support") + contact(1) + contact(2),
            ),
            EdgeCase("empty address", "stale", None, contacts=contact(0, email="")),
            EdgeCase(
                "contact type twice",
                "stale",
                None,
                contacts=contact(0) + contact(0)[:1],
            ),
            EdgeCase("contact in slot 3", "stale", None, contacts=contact(3)),
            EdgeCase("contact without names", "stale", 0, contacts=contact(0)[:2]),
            EdgeCase(
                "logins under a former name", "never_used", 0, logged_as="urn:former"
            ),
            EdgeCase("dangling pointer", None, None, pointer=9),
        ],
        start=1,
    )
)

ENTITY_ID_BY_CASE = {case.about: entity_id for entity_id, case in CASES.items()}
CONTACTABLE_IDS = [
    entity_id for entity_id, case in CASES.items() if case.slot is not None
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build the input rows for all edge cases, keyed by table name."""
    tables = {"entities": [], "revisions": [], "entity_attributes": [], "logins": []}
    for entity_id, case in CASES.items():
        name, created_at = f"urn:service:{entity_id}", at(case.created_at)
        tables["entities"].append((entity_id, case.pointer, name, created_at))
        tables["revisions"] += [
            (entity_id, revision, name, *type_and_state, created_at)
            for revision, *type_and_state in case.revisions
        ]
        tables["entity_attributes"] += [
            (entity_id, *row, created_at) for row in case.attributes + case.contacts
        ]
        tables["logins"] += [
            (case.logged_as or name, login_at and at(login_at))
            for login_at in case.logins
        ]
    return tables
