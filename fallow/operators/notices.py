"""Render warning notices from contacts and assign their sender and recipient."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallow.functions.text import null_to_empty
from fallow.functions.times import deadline
from fallow.policy import DESK, Policy

# The {} placeholders come from the policy; the %s placeholders are filled per row (contact name, URI, deadline).
NOTICE_TEXT = """Dear %s,

We are writing to you as the contact of this entry in the service registry:

    %s

It appears to be out of use. We take that to be so when the last login is
more than {inactive_days} days old, or when {grace_days} days have passed since registration
without a first login.

One login within {notice_days} days, before %s, is enough to keep the entry.
Without one it will be listed for removal.

Replies to this message are not read.
Questions are welcome at {desk_address}.
"""


def notice_fields(contacts: DataFrame) -> DataFrame:
    """Select the contact columns needed to build a notice."""
    return contacts.select("entity_id", "entity_uri", "email", "given_name", "surname")


def _full_name() -> Column:
    return F.concat_ws(" ", null_to_empty("given_name"), null_to_empty("surname"))


def render_notices(contacts: DataFrame, policy: Policy) -> DataFrame:
    """Add ``notice_id``, ``deadline``, ``subject`` and ``body``. Stale and never-used entities share a template.

    The id depends only on the entity and the deadline, so reruns are idempotent.
    """
    due_date = deadline(policy.as_of, policy.notice_days)
    template = NOTICE_TEXT.format(
        inactive_days=policy.inactive_days,
        grace_days=policy.grace_days,
        notice_days=policy.notice_days,
        desk_address=policy.mail.desk_address.replace("%", "%%"),
    )
    return contacts.withColumns(
        {
            "notice_id": F.concat_ws(".", due_date, "entity_id"),
            "deadline": due_date,
            "subject": F.lit(policy.mail.subject),
            "body": F.format_string(
                template,
                _full_name(),
                null_to_empty("entity_uri"),
                due_date.cast("string"),
            ),
        }
    )


def route_notices(notices: DataFrame, policy: Policy) -> DataFrame:
    """Add sender and recipient columns. The policy selects the service desk or the contact as recipient."""
    mail = policy.mail
    send_to_desk = mail.recipient_mode == DESK
    return notices.withColumns(
        {
            "to_address": F.lit(mail.desk_address) if send_to_desk else F.col("email"),
            "to_name": F.lit(mail.desk_name) if send_to_desk else _full_name(),
            "from_address": F.lit(mail.sender_address),
            "from_name": F.lit(mail.sender_name),
        }
    )


def compose_notices(contacts: DataFrame, policy: Policy) -> DataFrame:
    """Build one rendered and addressed notice per contact."""
    return route_notices(render_notices(notice_fields(contacts), policy), policy)


def past_warnings(sent_notices: DataFrame) -> DataFrame:
    """Deduplicate sent notices to ``entity_id, deadline, warned_at``, keeping each warning's earliest send time."""
    return sent_notices.groupBy("entity_id", "deadline").agg(
        F.min("sent_at").alias("warned_at")
    )
