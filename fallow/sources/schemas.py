"""Input table schemas and schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    CharType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

Columns = Mapping[str, str]

LEDGER_SCHEMA: Columns = {"entity_id": "bigint", "status": "string", "deadline": "date"}

TABLE_SCHEMAS: Mapping[str, Columns] = {
    "entities": {
        "entity_id": "bigint",
        "current_revision": "int",
        "entity_name": "string",
        "created_at": "timestamp_ntz",
    },
    "revisions": {
        "entity_id": "bigint",
        "revision": "int",
        "entity_uri": "string",
        "entity_type": "string",
        "state": "string",
        "revised_at": "timestamp_ntz",
    },
    "entity_attributes": {
        "entity_id": "bigint",
        "revision": "int",
        "attr_key": "string",
        "attr_value": "string",
        "created_at": "timestamp_ntz",
    },
    "logins": {
        "entity_name": "string",
        "login_at": "timestamp_ntz",
        "idp_name": "string",
        "user_id": "bigint",
        "received_at": "timestamp_ntz",
    },
    "warning_ledger": LEDGER_SCHEMA,
    "state_files": {"file_id": "bigint", "file_kind": "string", "json_text": "string"},
    "sent_notices": {
        "message_id": "bigint",
        "entity_id": "bigint",
        "sent_at": "timestamp_ntz",
        "deadline": "date",
        "recipient_mode": "string",
        "to_address": "string",
    },
    "run_policies": {
        "policy_id": "bigint",
        "type_pattern": "string",
        "state_pattern": "string",
        "inactive_days": "int",
        "grace_days": "int",
        "notice_days": "int",
    },
    "run_calendar": {"run_id": "bigint", "run_at": "timestamp_ntz"},
}

REGISTRY_TABLES = ("entities", "revisions", "entity_attributes")
RUN_TABLES = (*REGISTRY_TABLES, "logins")

# The expiry run works without these columns; they are required only by the reports that use them.
OPTIONAL_COLUMNS = frozenset({"revised_at", "idp_name", "user_id", "received_at"})

# The source types that may be cast to each declared type.
_CASTABLE_TYPES = {
    "bigint": (IntegralType, DecimalType),
    "int": (IntegralType, DecimalType),
    "string": (StringType, VarcharType, CharType),
    "date": (DateType,),
    "timestamp_ntz": (TimestampNTZType, TimestampType, DateType),
}


class SchemaError(ValueError):
    """Raised when a source table is missing a required column or has an incompatible column type."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items())
        )
        .limit(0)
    )


def get_required_columns(table_name: str) -> list[str]:
    """Return the columns that every source of the table must provide."""
    return [name for name in TABLE_SCHEMAS[table_name] if name not in OPTIONAL_COLUMNS]


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match the table's schema, or raise :class:`SchemaError`.

    Reading with an explicit schema alone would fill missing columns with nulls, and null login
    timestamps would make every service look unused.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    missing_columns = [
        name for name in get_required_columns(table_name) if name not in source_fields
    ]
    if missing_columns:
        raise SchemaError(
            f"table {table_name} lacks the column(s) {', '.join(missing_columns)}"
        )
    exprs = []
    for name, dtype in TABLE_SCHEMAS[table_name].items():
        if field := source_fields.get(name):
            source_dtype = field.dataType.simpleString()
            if not isinstance(field.dataType, _CASTABLE_TYPES[dtype]):
                raise SchemaError(
                    f"column {table_name}.{name} is {source_dtype}, not {dtype}"
                )
            # A redundant alias would prevent Spark from reusing a shuffle across branches of a plan.
            exprs.append(
                name
                if (field.name, source_dtype) == (name, dtype)
                else f"CAST(`{field.name}` AS {dtype}) AS {name}"
            )
    return df.selectExpr(*exprs)
