"""Expiry policy and email configuration for a run."""

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

EXACT_DAY = "exact_day"
RECHECKED = "rechecked"
PROMOTION_RULES = (EXACT_DAY, RECHECKED)

DESK = "desk"
CONTACT = "contact"
RECIPIENT_MODES = (DESK, CONTACT)

# Values defined by the registry: entity types, workflow states and attribute keys.
SERVICE_TYPE = "saml20-sp"
PROVIDER_TYPE = "saml20-idp"
TEST_STATE = "testaccepted"
PRODUCTION_STATE = "prodaccepted"
DISPLAY_NAME_KEY = "name:en"
ENDPOINT_KEY = "AssertionConsumerService:0:Location"
MARKER_KEY = "coin:gadgetbaseurl"


@dataclass(frozen=True)
class MailSettings:
    """Sender, subject and recipient (the service desk or each service's contact) for notice emails."""

    recipient_mode: str = DESK
    desk_address: str = "desk@registry.example"
    desk_name: str = "Service Desk"
    sender_address: str = "noreply@registry.example"
    sender_name: str = "Service Registry"
    subject: str = "Connection expired"

    def __post_init__(self) -> None:
        if self.recipient_mode not in RECIPIENT_MODES:
            raise ValueError(
                f"recipient_mode must be one of {RECIPIENT_MODES}, not {self.recipient_mode!r}"
            )


@dataclass(frozen=True)
class Policy:
    """Rules for detecting, warning and expiring unused services as of a given run time.

    Attributes:
        as_of: Timezone-naive run time, on the same clock as the table timestamps. No job reads the system clock.
        entity_type: LIKE pattern for the type of the entities in scope.
        state: LIKE pattern for their workflow state.
        inactive_days: Days without a login after which a service is stale.
        grace_days: Days after registration within which a first login is expected.
        notice_days: Days between a warning and its deadline.
        marker_key: Attribute key that identifies an OAuth client.
        endpoint_key: Attribute key for the login endpoint, which OAuth clients leave blank.
        strict_marker: Exempt a client only if its marker is non-empty and in the current revision.
        contact_type: Contact type eligible for warnings.
        contact_slots: Contact slots to consider; the lowest usable slot is selected.
        cut_log: Ignore logins at or after ``as_of``. If False, a service whose latest login falls in
            that range (e.g. due to clock skew) is treated as having no logins.
        promotion: ``exact_day`` marks a warned service as removable on its deadline, regardless of changes
            since the last run. ``rechecked`` does so on or after the deadline, and only if the service
            is still unused.
        mail: Addresses and subject of the notices.
    """

    as_of: datetime
    entity_type: str = SERVICE_TYPE
    state: str = TEST_STATE
    inactive_days: int = 180
    grace_days: int = 60
    notice_days: int = 14
    marker_key: str = MARKER_KEY
    endpoint_key: str = ENDPOINT_KEY
    strict_marker: bool = False
    contact_type: str = "technical"
    contact_slots: tuple[int, ...] = (0, 1, 2)
    cut_log: bool = False
    promotion: str = EXACT_DAY
    mail: MailSettings = MailSettings()

    def __post_init__(self) -> None:
        if not isinstance(self.as_of, datetime) or self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of must be a datetime without a time zone, like the times in the tables"
            )
        if min(self.inactive_days, self.notice_days) < 1 or self.grace_days < 0:
            raise ValueError(
                "inactive_days and notice_days must be at least 1, and grace_days at least 0"
            )
        if not self.contact_slots or len(set(self.contact_slots)) < len(
            self.contact_slots
        ):
            raise ValueError(
                "contact_slots must name at least one slot, and none twice"
            )
        if self.promotion not in PROMOTION_RULES:
            raise ValueError(
                f"promotion must be one of {PROMOTION_RULES}, not {self.promotion!r}"
            )

    @property
    def run_date(self) -> date:
        """The calendar date of the run."""
        return self.as_of.date()

    @property
    def active_since(self) -> datetime:
        """The inactivity cutoff: a service is stale if its latest login is before this time."""
        return self.as_of - timedelta(days=self.inactive_days)

    def at(self, as_of: datetime) -> "Policy":
        """Return a copy of this policy with a different run time."""
        return replace(self, as_of=as_of)

    def rechecked(self) -> "Policy":
        """Return a conservative copy that never warns a recently used service or marks it as removable."""
        return replace(self, promotion=RECHECKED, cut_log=True)


# Used when the caller passes no policy. The run time is fixed to keep results reproducible.
DEFAULT_POLICY = Policy(as_of=datetime(2024, 7, 1))
