"""Convert the ledger to and from JSON id maps: ``{"7":"15-07-2024"}`` if pending, ``{"9":""}`` if removable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallow.functions.rules import PENDING, REMOVABLE
from fallow.functions.text import id_shard

DEADLINE_FORMAT = "dd-MM-yyyy"
DEADLINE_PATTERN = r"\A[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z"
ID_PATTERN = r"\A[0-9]{1,18}\z"

# Spark's JSON parser accepts trailing text and non-string values, and returns null for both malformed
# input and empty state (null or []), so documents are validated by regex first. Possessive quantifiers
# prevent backtracking, which keeps validation linear in the document length.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_MEMBER = rf"{_JSON_STRING}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}{_JSON_STRING}{_JSON_WHITESPACE}"
STRING_MAP_PATTERN = rf"\A{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}(?:{_JSON_MEMBER}(?:,{_JSON_WHITESPACE}{_JSON_MEMBER})*+)?+\}}{_JSON_WHITESPACE}\z"
EMPTY_STATE_PATTERN = (
    rf"\A{_JSON_WHITESPACE}(?:null|\[{_JSON_WHITESPACE}\]){_JSON_WHITESPACE}\z"
)


def validate_state_files(state_files: DataFrame) -> DataFrame:
    """Parse and validate state files, producing one row per entry and one row per unreadable file.

    Returns ``file_id, file_kind, entry_key, entry_value``, the parsed ``entity_id`` and ``deadline``, and
    ``problem``: null, ``unreadable_file``, ``bad_id`` or ``bad_deadline``. Duplicate keys within a file
    keep their last value.
    """
    text = F.col("json_text")
    key = F.col("entry_key")
    value = F.col("entry_value")
    document = F.when(text.rlike(STRING_MAP_PATTERN), text).when(
        text.rlike(EMPTY_STATE_PATTERN), "{}"
    )
    members = F.map_entries(F.from_json(document, "map<string,string>"))
    unreadable_placeholder = F.array(
        F.lit(None).cast("struct<key:string,value:string>")
    )
    entries = (
        state_files.select(
            "file_id",
            "file_kind",
            F.posexplode(F.coalesce(members, unreadable_placeholder)).alias(
                "at", "member"
            ),
        )
        .groupBy("file_id", "file_kind", F.col("member.key").alias("entry_key"))
        .agg(F.max_by("member.value", "at").alias("entry_value"))
    )
    is_pending = F.col("file_kind") == PENDING
    parsed_entries = entries.withColumns(
        {
            "entity_id": F.when(key.rlike(ID_PATTERN), key.try_cast("bigint")),
            "deadline": F.when(
                is_pending & value.rlike(DEADLINE_PATTERN),
                F.try_to_date(value, DEADLINE_FORMAT),
            ),
        }
    )
    validation_error = (
        F.when(key.isNull(), "unreadable_file")
        .when(F.col("entity_id").isNull(), "bad_id")
        .when(is_pending & F.col("deadline").isNull(), "bad_deadline")
    )
    return parsed_entries.withColumn("problem", validation_error)


def get_rejected_entries(validation_results: DataFrame) -> DataFrame:
    """Return the rows from :func:`validate_state_files` that failed validation."""
    rejected_entries = validation_results.filter(F.col("problem").isNotNull())
    return rejected_entries.select(
        "file_id", "file_kind", "entry_key", "entry_value", "problem"
    )


def ledger_from_entries(validation_results: DataFrame) -> DataFrame:
    """Build the ledger from valid entries. On conflict, prefer removable over pending, then the latest deadline."""
    is_removable = F.bool_or(F.col("file_kind") == REMOVABLE)
    return (
        validation_results.filter(F.col("problem").isNull())
        .groupBy("entity_id")
        .agg(
            F.when(is_removable, REMOVABLE).otherwise(PENDING).alias("status"),
            F.when(~is_removable, F.max("deadline")).alias("deadline"),
        )
    )


def ledger_from_json(state_files: DataFrame) -> DataFrame:
    """Build the ledger from JSON state files, skipping invalid files and entries."""
    return ledger_from_entries(validate_state_files(state_files))


def get_unexportable_entries(ledger: DataFrame) -> DataFrame:
    """Return pending entries without a deadline, which the JSON format cannot represent."""
    return ledger.filter((F.col("status") == PENDING) & F.col("deadline").isNull())


def ledger_to_json(ledger: DataFrame, shard_size: int) -> DataFrame:
    """Serialize the ledger to one JSON document per status and range of ``shard_size`` ids.

    Returns ``file_kind, shard, entry_count, json_text``. Keys are sorted in ascending order. A status with no
    entries gets a single ``{}`` document.
    """
    value = F.when(F.col("status") == REMOVABLE, "").otherwise(
        F.date_format("deadline", DEADLINE_FORMAT)
    )
    entries = ledger.select(
        F.col("status").alias("file_kind"), "entity_id", value.alias("value")
    )
    entries = entries.filter(F.col("value").isNotNull())
    id_map = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("entity_id", "value")))
    )
    documents = entries.groupBy(
        "file_kind", id_shard("entity_id", shard_size).alias("shard")
    ).agg(F.count("*").alias("entry_count"), F.to_json(id_map).alias("json_text"))
    file_kinds = ledger.sparkSession.range(1).select(
        F.explode(F.lit([PENDING, REMOVABLE])).alias("file_kind")
    )
    missing_kinds = file_kinds.join(
        entries.select("file_kind").distinct(), "file_kind", "left_anti"
    )
    return documents.unionByName(
        missing_kinds.selectExpr(
            "*", "0L AS shard", "0L AS entry_count", "'{}' AS json_text"
        )
    )
