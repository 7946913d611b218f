"""Resolve "server not modified" revisit records in web archives to their original content.

A crawler that receives a 304 stores a revisit record without a payload. Its content comes from the latest earlier
full response for the same canonical URL, provided that their validators match (RFC 9111, section 4.3.4). That
response's headers are updated with the headers of the 304 (section 3.2).

The as-of join runs on distinct timestamps over progressively coarser time buckets, so no window partition holds all
captures of a URL. Payloads are excluded from it and joined once, at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fallow.llm.frames import store
from fallow.llm.urls import canonical_url
from fallow.operators.keyed import lookup

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
FULL_STATUSES = (200, 203)

RESOLVED = "resolved"

# Headers that a 304 must not update: those describing the stored payload, and hop-by-hop headers.
PROTECTED_HEADERS = (
    "content-length",
    "content-encoding",
    "content-range",
    "content-type",
    "content-md5",
    "content-digest",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

# A first-level bucket spans 2**18 microseconds. A second-level bucket spans 2**18 of those, giving 460 per year.
_BLOCK_BITS = (18, 18)


def _with_previous_response(
    timeline: DataFrame, bucket_bits: Sequence[int]
) -> DataFrame:
    """Return ``url, tick, earlier``, where ``earlier`` is the URL's maximum ``response`` before that tick.

    ``url, tick`` must be unique in ``timeline``.
    """
    bucket = F.shiftright("tick", bucket_bits[0]) if bucket_bits else F.lit(0)
    bucketed = timeline.withColumn("block", bucket)
    window = (
        Window.partitionBy("url", "block")
        .orderBy("tick")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_bucket = bucketed.withColumn("earlier", F.max("response").over(window))
    if not bucket_bits:
        return within_bucket.select("url", "tick", "earlier")
    buckets = bucketed.groupBy("url", F.col("block").alias("tick")).agg(
        F.max("response").alias("response")
    )
    across_buckets = _with_previous_response(buckets, bucket_bits[1:]).toDF(
        "url", "block", "further"
    )
    return lookup(within_bucket, across_buckets, ["url", "block"]).selectExpr(
        "url", "tick", "coalesce(earlier, further) AS earlier"
    )


def _header_values(headers_col: str, name: str) -> Column:
    return F.filter(headers_col, lambda header: F.lower(header["name"]) == name)[
        "value"
    ]


def _first_header_value(headers_col: str, name: str) -> Column:
    return F.get(_header_values(headers_col, name), 0)


def _compare_validators(new_col: str, old_col: str) -> dict[str, Column]:
    """Return the ``validator`` present in both header columns and the ``outcome`` of comparing its values."""
    new_etag = _first_header_value(new_col, "etag")
    old_etag = _first_header_value(old_col, "etag")
    new_date = _first_header_value(new_col, "last-modified")
    old_date = _first_header_value(old_col, "last-modified")
    # A weak ETag on the 304 also matches a stored strong ETag with the same value; a strong one matches only itself.
    etag_matches = (new_etag == old_etag) | (
        new_etag == F.concat(F.lit("W/"), old_etag)
    )
    date_matches = new_date == old_date
    outcome = (
        F.when(F.isnull("source"), "no_earlier_response")
        .when(
            F.coalesce(
                etag_matches, date_matches, new_etag.isNull() & new_date.isNull()
            ),
            RESOLVED,
        )
        .when(F.coalesce(etag_matches, date_matches).isNull(), "validator_missing")
        .otherwise("validator_mismatch")
    )
    validator = F.when(etag_matches.isNotNull(), "etag").when(
        date_matches.isNotNull(), "last-modified"
    )
    return {"outcome": outcome, "validator": validator}


def _merged_headers(new_col: str, old_col: str) -> Column:
    """Return the stored headers that are not replaced, followed by the permitted updates from the 304."""
    connection_headers = F.split(
        F.lower(F.array_join(_header_values(new_col, "connection"), ",")), r"\s*,\s*"
    )
    protected = F.concat(F.lit(list(PROTECTED_HEADERS)), connection_headers)
    updates = F.filter(
        new_col, lambda header: ~F.array_contains(protected, F.lower(header["name"]))
    )
    replaced = F.transform(updates, lambda header: F.lower(header["name"]))
    return F.concat(
        F.filter(
            old_col, lambda header: ~F.array_contains(replaced, F.lower(header["name"]))
        ),
        updates,
    )


def _materialize_captures(records: DataFrame) -> DataFrame:
    """Materialize revisits and full responses, each with a unique ``serial``, so the archives are read only once."""
    is_revisit = (F.col("record_type") == "revisit") & F.col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    is_intact = F.isnull("truncated") & F.isnull("problem") & F.isnotnull("payload")
    is_full_response = (
        (F.col("record_type") == "response")
        & F.col("http_status").isin(*FULL_STATUSES)
        & is_intact
    )
    captures = records.filter(is_revisit | is_full_response).select(
        F.monotonically_increasing_id().alias("serial"),
        is_revisit.alias("is_revisit"),
        canonical_url(
            F.coalesce(F.when(is_revisit, F.col("refers_to_uri")), "target_uri")
        ).alias("url"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("tick"),
        F.coalesce("http_headers", F.array()).alias("headers"),
        "record_id",
        "target_uri",
        "payload",
    )
    return store(captures)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``parse_warc``.

    Each row has the revisit's ``record_id, target_uri, url, captured_at``, an ``outcome``, the ``validator`` that was
    compared, and the ``source_record_id`` and ``source_captured_at`` of the response it was validated against.
    Resolved rows also have that response's ``payload`` and the merged ``http_headers``. Outcomes are:

    * ``resolved``: the ETags match (falling back to Last-Modified if either is missing), or the 304 has no validator;
    * ``validator_mismatch``: the validators differ, so the page changed in a capture missing from the input;
    * ``validator_missing``: the response has none of the 304's validators;
    * ``no_earlier_response``: no eligible response exists, or the revisit has no URL or timestamp.

    A response is eligible if it is strictly earlier, has status 200 or 203, and is neither truncated nor corrupt; its
    payload may be empty or of any length, but not null. Timestamp ties are broken by the highest record id. Duplicate
    revisits each produce a row, and duplicate responses do not affect the result. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    captures = _materialize_captures(records)
    response = F.when(~F.col("is_revisit"), F.struct("tick", "record_id", "serial"))
    joinable = captures.filter("url IS NOT NULL AND tick IS NOT NULL")
    timeline = store(
        joinable.groupBy("url", "tick").agg(
            F.max(response).dropFields("record_id").alias("response")
        )
    )
    matches = _with_previous_response(timeline, _BLOCK_BITS).selectExpr(
        "url", "tick", "earlier.serial AS source"
    )

    responses = captures.filter("NOT is_revisit")
    sources = responses.selectExpr(
        "serial AS source",
        "record_id AS source_record_id",
        "tick AS source_tick",
        "headers AS source_headers",
    )
    joined = lookup(
        lookup(captures.filter("is_revisit"), matches, ["url", "tick"], "left"),
        sources,
        "source",
        "left",
    )
    is_resolved = F.col("outcome") == RESOLVED
    validated = joined.withColumns(
        _compare_validators("headers", "source_headers")
    ).select(
        "record_id",
        "target_uri",
        "url",
        F.timestamp_micros("tick").alias("captured_at"),
        "outcome",
        "validator",
        "source_record_id",
        F.timestamp_micros("source_tick").alias("source_captured_at"),
        F.when(is_resolved, _merged_headers("headers", "source_headers")).alias(
            "http_headers"
        ),
        # Unresolved revisits use their own serial as the join key: it matches nothing and avoids null-key skew.
        F.when(is_resolved, F.col("source")).otherwise(F.col("serial")).alias("serial"),
    )
    return (
        store(validated)
        .join(responses.select("serial", "payload"), "serial", "left")
        .drop("serial")
    )
