"""Expiry rules as column expressions, shared by batch runs, streaming jobs, replay and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fallow.functions.times import Days, TimestampLike, cutoff, day_of, deadline, moment
from fallow.policy import EXACT_DAY, Policy

# Reasons for flagging a service as unused.
STALE = "stale"
NEVER_USED = "never_used"

# Ledger entry statuses.
PENDING = "pending"
REMOVABLE = "removable"

# State transitions that a run can apply to a ledger entry.
OPENED = "opened"
CARRIED = "carried"
RELEASED = "released"
PROMOTED = "promoted"
KEPT = "kept"


def holds(condition: Column) -> Column:
    """Coalesce a nullable boolean condition to false."""
    return F.coalesce(condition, F.lit(False))


def in_scope(entity_type: str, state: str) -> Column:
    """Check whether the ``entity_type`` and ``state`` columns match the given LIKE patterns."""
    return F.col("entity_type").like(entity_type) & F.col("state").like(state)


def has_login_before(as_of: TimestampLike) -> Column:
    """Check whether ``last_login_at`` is non-null and earlier than ``as_of``. Never returns null."""
    return holds(F.col("last_login_at") < moment(as_of))


def is_stale(as_of: TimestampLike, inactive_days: Days) -> Column:
    """Check whether ``last_login_at`` is more than ``inactive_days`` before ``as_of``."""
    return F.col("last_login_at") < cutoff(as_of, inactive_days)


def is_past_grace_period(as_of: TimestampLike, grace_days: Days) -> Column:
    """Check whether ``created_at`` is more than ``grace_days`` before ``as_of``."""
    return F.col("created_at") < cutoff(as_of, grace_days)


def is_never_used(as_of: TimestampLike, grace_days: Days) -> Column:
    """Check whether the entity is past its grace period and has no login before ``as_of``."""
    return is_past_grace_period(as_of, grace_days) & ~has_login_before(as_of)


def unused_reason(policy: Policy) -> Column:
    """Return ``stale``, ``never_used`` or null based on the ``last_login_at`` and ``created_at`` columns."""
    return unused_reason_for_limits(
        policy.as_of, policy.inactive_days, policy.grace_days
    )


def unused_reason_for_limits(
    as_of: TimestampLike, inactive_days: Days, grace_days: Days
) -> Column:
    """Like :func:`unused_reason`, with explicit thresholds. The grace period does not apply to stale services."""
    return F.when(is_stale(as_of, inactive_days), STALE).when(
        is_never_used(as_of, grace_days), NEVER_USED
    )


def has_period_before(as_of: TimestampLike) -> Column:
    """Check whether any usage period in the ``periods`` array starts before ``as_of``. Never returns null."""
    return holds(F.array_min(F.col("periods.period_start")) < moment(as_of))


def reason_from_periods(as_of: TimestampLike, policy: Policy) -> Column:
    """Return the point-in-time unused reason for any ``as_of``, considering only earlier logins.

    Only ``created_at`` and the ``periods`` array are needed: no gap between logins within a period exceeds the
    inactivity threshold, so a service is active from a period's start until ``inactive_days`` after its end.
    """
    as_of_ts = moment(as_of)
    cutoff_ts = cutoff(as_of, policy.inactive_days)
    is_active = F.exists(
        "periods",
        lambda period: (period["period_start"] < as_of_ts)
        & (period["period_end"] >= cutoff_ts),
    )
    return F.when(has_period_before(as_of), F.when(~is_active, STALE)).when(
        is_past_grace_period(as_of, policy.grace_days), NEVER_USED
    )


def is_due(due_on: Column, as_of: TimestampLike, promotion: str) -> Column:
    """Check whether ``due_on`` equals the ``as_of`` date or, under the rechecked rule, is on or before it."""
    return (
        due_on == day_of(as_of) if promotion == EXACT_DAY else due_on <= day_of(as_of)
    )


def transition(
    status: Column,
    due_on: Column,
    contactable: Column,
    as_of: TimestampLike,
    promotion: str,
) -> Column:
    """Derive an entity's state transition from its ledger entry and whether it is a candidate with a contact.

    ``status`` is null for an entity with no ledger entry. The result is null if no entry exists and none is opened.
    """
    deadline_reached = is_due(due_on, as_of, promotion)
    should_promote = (
        deadline_reached if promotion == EXACT_DAY else deadline_reached & contactable
    )
    pending_transition = (
        F.when(should_promote, PROMOTED).when(contactable, CARRIED).otherwise(RELEASED)
    )
    return (
        F.when(status == REMOVABLE, KEPT)
        .when(status == PENDING, pending_transition)
        .when(contactable, OPENED)
    )


def status_after(transition_col: Column) -> Column:
    """Return the status after a transition, or null if no ledger entry remains."""
    return F.when(transition_col.isin(OPENED, CARRIED), PENDING).when(
        transition_col.isin(PROMOTED, KEPT), REMOVABLE
    )


def deadline_after(
    transition_col: Column, due_on: Column, as_of: TimestampLike, notice_days: int
) -> Column:
    """Return the deadline after a transition. Only pending entries have one."""
    return F.when(transition_col == OPENED, deadline(as_of, notice_days)).when(
        transition_col == CARRIED, due_on
    )
