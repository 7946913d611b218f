"""Ledger state transitions: a warned service is pending until it is released or becomes removable.

``contactable`` refers to this run's candidates that have a usable contact, one row per ``entity_id``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallow.functions import rules
from fallow.functions.times import deadline
from fallow.policy import Policy

LEDGER_COLUMNS = ("entity_id", "status", "deadline")


def advance_ledger(
    ledger: DataFrame,
    entities: DataFrame,
    policy: Policy,
    is_contactable: Column | None = None,
) -> DataFrame:
    """Apply one run's state transitions to the ledger with a single full outer join.

    All ``entities`` are treated as contactable unless an ``is_contactable`` condition is given. The result has
    their columns, ``earlier_status`` and ``earlier_deadline``, the ``transition``, and the new ``status``
    and ``deadline``.
    """
    previous = ledger.selectExpr(
        "entity_id", "status AS earlier_status", "deadline AS earlier_deadline"
    )
    flagged = entities.withColumn(
        "_contactable", F.lit(True) if is_contactable is None else is_contactable
    )
    prev_status = F.col("earlier_status")
    prev_deadline = F.col("earlier_deadline")
    transition = F.col("transition")
    transition_expr = rules.transition(
        prev_status,
        prev_deadline,
        F.col("_contactable"),
        policy.as_of,
        policy.promotion,
    )
    return (
        flagged.join(previous, "entity_id", "full_outer")
        .withColumn("transition", transition_expr)
        .withColumns(
            {
                "status": rules.status_after(transition),
                "deadline": rules.deadline_after(
                    transition, prev_deadline, policy.as_of, policy.notice_days
                ),
            }
        )
        .drop("_contactable")
    )


def next_ledger(transitions: DataFrame) -> DataFrame:
    """Return the ledger entries that remain after :func:`advance_ledger`."""
    return transitions.filter(F.col("status").isNotNull()).select(*LEDGER_COLUMNS)


def with_transition(transitions: DataFrame, transition: str) -> DataFrame:
    """Filter the output of :func:`advance_ledger` to the given transition."""
    return transitions.filter(F.col("transition") == transition)


def exclude_already_warned(contactable: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the entities not yet warned, meaning those that are neither pending nor removable."""
    return contactable.join(ledger, "entity_id", "left_anti")


def open_pending(
    ledger: DataFrame, contactable: DataFrame, policy: Policy
) -> DataFrame:
    """Return the entities to warn in this run, with their new ``status`` and ``deadline`` added."""
    pending_cols = {
        "status": F.lit(rules.PENDING),
        "deadline": deadline(policy.as_of, policy.notice_days),
    }
    return exclude_already_warned(contactable, ledger).withColumns(pending_cols)


def carry_pending(
    ledger: DataFrame, contactable: DataFrame, policy: Policy
) -> DataFrame:
    """Return the pending entries that keep their deadline and get no second notice."""
    return with_transition(advance_ledger(ledger, contactable, policy), rules.CARRIED)


def release_pending(
    ledger: DataFrame, contactable: DataFrame, policy: Policy
) -> DataFrame:
    """Return the pending entries dropped from the ledger because the service is no longer in ``contactable``."""
    return with_transition(advance_ledger(ledger, contactable, policy), rules.RELEASED)


def promote_due(ledger: DataFrame, contactable: DataFrame, policy: Policy) -> DataFrame:
    """Return the pending entries that become removable under the policy's promotion rule."""
    return with_transition(advance_ledger(ledger, contactable, policy), rules.PROMOTED)


def removal_queue(ledger: DataFrame) -> DataFrame:
    """Return the removable entries. This is a terminal status: they are never cleared or warned again."""
    return ledger.filter(F.col("status") == rules.REMOVABLE)


def with_obsolete_reason(
    notices: DataFrame, ledger: DataFrame, today: date
) -> DataFrame:
    """Add ``obsolete``: the reason it is too late to send a notice, or null if a login can still resolve it."""
    entries = ledger.selectExpr("entity_id", "status AS _status", "deadline AS _due_on")
    reason = (
        F.when(F.col("_status") == rules.REMOVABLE, "already removable")
        .when(~F.col("_due_on").eqNullSafe(F.col("deadline")), "no longer pending")
        .when(F.col("deadline") <= today, "deadline reached")
    )
    return notices.join(entries, "entity_id", "left").select(
        *notices.columns, reason.alias("obsolete")
    )
