"""Extract contacts, which the registry flattens into attributes with keys ``contacts:SLOT:FIELD``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallow.functions.text import normalize_email, sql_text
from fallow.operators.attributes import (
    current_attributes,
    collect_attributes,
    joined_value,
    pivot_attributes,
    select_attributes,
)
from fallow.operators.keyed import Key, deduplicate_by_key
from fallow.policy import DISPLAY_NAME_KEY, Policy

# Maps contact column names to registry field names.
CONTACT_FIELDS = {
    "email": "emailAddress",
    "contact_type": "contactType",
    "given_name": "givenName",
    "surname": "surName",
}

# A slot is a number of up to nine digits without leading zeros.
CONTACT_KEY_PATTERN = (
    rf"\Acontacts:(0|[1-9][0-9]{{0,8}}):({'|'.join(CONTACT_FIELDS.values())})\z"
)

DIRECTORY_ORDER = ("entity_type", "state", "display_name", "entity_id")


def contact_keys(
    slots: Sequence[int], fields: Iterable[str] = CONTACT_FIELDS
) -> list[str]:
    """Return the attribute keys for the given contact slots and fields."""
    return [
        f"contacts:{slot}:{CONTACT_FIELDS[name]}" for name in fields for slot in slots
    ]


def contact_slots(
    attributes: DataFrame, slots: Sequence[int] | None = None
) -> DataFrame:
    """Pivot the :data:`CONTACT_FIELDS` to one row per entity, revision and slot, optionally limited to ``slots``."""
    if slots is None:
        attrs = select_attributes(attributes, pattern="contacts:%").filter(
            F.col("attr_key").rlike(CONTACT_KEY_PATTERN)
        )
    else:
        attrs = select_attributes(attributes, contact_keys(slots))
    slot = F.expr("try_cast(split_part(attr_key, ':', 2) AS INT)")
    field = F.expr("split_part(attr_key, ':', 3)")
    parsed = attrs.withColumns({"slot": slot, "attr_key": field})
    return pivot_attributes(parsed, ["entity_id", "revision", "slot"], CONTACT_FIELDS)


def is_usable(contact_type: str) -> Column:
    """Check that a contact has exactly the given type and a non-empty email. A duplicated type does not match."""
    return (F.col("contact_type") == contact_type) & (F.col("email") != "")


def usable_contacts(contacts: DataFrame, contact_type: str) -> DataFrame:
    """Return the contacts that can receive a warning."""
    return contacts.filter(is_usable(contact_type))


def first_contact(contacts: DataFrame, key: Key = "entity_id") -> DataFrame:
    """Return the contact with the lowest slot number for each entity."""
    return deduplicate_by_key(contacts, key, "slot")


def sort_contacts(contacts: DataFrame) -> DataFrame:
    """Sort contacts by entity type, state and display name, with nulls first and ties broken by entity ID."""
    return contacts.orderBy(*DIRECTORY_ORDER)


def _explode_contact_slots(
    collected: DataFrame, group_cols: Sequence[str], slots: Sequence[int]
) -> DataFrame:
    """Explode each entity's collected attributes into one row per slot, each with the entity's display name."""

    def build_slot_sql(slot: int) -> str:
        keys = ", ".join(map(sql_text, contact_keys([slot])))
        return f"struct({slot:d} AS slot, array({keys}) AS keys)"

    return collected.selectExpr(
        *group_cols,
        "entries",
        f"inline(array({', '.join(map(build_slot_sql, slots))}))",
    ).selectExpr(
        *group_cols,
        "slot",
        *(
            f"{joined_value(f'keys[{index}]')} AS {name}"
            for index, name in enumerate(CONTACT_FIELDS)
        ),
        "array_max(filter(entries, entry -> array_contains(keys, entry.attr_key)).created_at) AS last_updated",
        f"{joined_value(sql_text(DISPLAY_NAME_KEY))} AS display_name",
    )


def technical_contacts(
    entities: DataFrame,
    attributes: DataFrame,
    policy: Policy,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the contact to warn for each entity that has one, using a single scan of the attributes.

    The result has ``entity_id, revision, slot``, the :data:`CONTACT_FIELDS`, the slot's ``last_updated``, the
    entity's ``display_name`` and the passthrough columns listed in ``carry``.
    """
    keys = [DISPLAY_NAME_KEY, *contact_keys(policy.contact_slots)]
    group_cols = ["entity_id", "revision", *carry]
    current_attrs = current_attributes(
        entities, select_attributes(attributes, keys), carry
    )
    contacts = _explode_contact_slots(
        collect_attributes(current_attrs, group_cols, keys),
        group_cols,
        policy.contact_slots,
    )
    return first_contact(usable_contacts(contacts, policy.contact_type), group_cols)


def contact_addresses(
    entities: DataFrame, attributes: DataFrame, policy: Policy
) -> DataFrame:
    """Return ``entity_id, address`` for each entity's distinct normalised emails, regardless of contact type."""
    emails = select_attributes(
        attributes, contact_keys(policy.contact_slots, ["email"])
    )
    current_emails = current_attributes(
        entities, emails.filter(F.col("attr_value").contains("@"))
    )
    return current_emails.select(
        "entity_id", normalize_email("attr_value").alias("address")
    ).distinct()
