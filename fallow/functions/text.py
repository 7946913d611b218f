"""Helpers for string normalization and concatenation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_email(address: Column | str) -> Column:
    """Trim an email address and lowercase its ASCII letters."""
    return ascii_lower(F.trim(address))


def normalize_name(name: Column | str) -> Column:
    """Trim a service name, strip trailing slashes and lowercase its ASCII letters."""
    return ascii_lower(F.rtrim(F.trim(name), F.lit("/")))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def comma_list(column: str, order_by: str) -> Column:
    """Aggregate the non-null values of ``column`` into a comma-separated string, or null if there are none."""
    return F.expr(
        f"listagg(CAST(`{column}` AS STRING), ',') WITHIN GROUP (ORDER BY `{order_by}`)"
    )


def id_shard(column: str, shard_size: int) -> Column:
    """Floor-divide an id by ``shard_size``. The result is exact for all 64-bit ids."""
    return F.expr(
        f"`{column}` DIV {shard_size:d} - IF(`{column}` % {shard_size:d} < 0, 1, 0)"
    )


def matching_labels(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
