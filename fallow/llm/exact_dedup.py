"""Exact deduplication using Golomb-coded fingerprints (Sanders, Schlag and Müller, IEEE Big Data 2013).

1. Each partition sorts short fingerprints of its texts and sends each range, Golomb-coded, to its owner (reducer).
2. The owner responds to each message with a bitmap of the fingerprints that it received more than once.
3. Flagged documents are duplicate candidates. Only these are grouped by content, which eliminates false positives.

Large duplicate groups do not cause skew: a partition sends a fingerprint at most twice, candidates are partially
aggregated before the shuffle, and the join that attaches the group results can be split. Messages and candidates
are materialized to shared storage, so a retried task cannot match a bitmap to the wrong rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallow.llm import golomb
from fallow.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from fallow.llm.frames import num_blocks, split_by_id, store
from fallow.operators.keyed import lookup

# Target number of fingerprints that a sender or owner task holds in memory at a time.
FINGERPRINTS_PER_TASK = 1_000_000

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``, treating null as an empty string."""
    text = F.coalesce(text, F.lit(""))
    for character in _ASCII_WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= FINGERPRINTS_PER_TASK:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)


def _encode_fingerprint_messages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Golomb-encode each block of fingerprints into one message row per owner.

    Each row also holds the document ids and their positions in the encoded sequence, which are not sent to the owner.
    """
    for block in _coalesce_batches(batches):
        block = block.sort_by([("owner", "ascending"), ("fingerprint", "ascending")])
        owners = block["owner"].to_numpy()
        offsets = run_offsets(owners)
        codes, slots = [], []
        for fingerprints in np.split(block["fingerprint"].to_numpy(), offsets[1:-1]):
            send_mask = np.ones(len(fingerprints), bool)
            send_mask[2:] = fingerprints[2:] != fingerprints[:-2]
            codes.append(golomb.encode(fingerprints[send_mask]))
            slots.append(np.cumsum(send_mask, dtype=np.int32) - 1)
        columns = [
            owners[offsets[:-1]],
            codes,
            to_list_array(block["id"], offsets),
            to_list_array(np.concatenate(slots), offsets),
        ]
        yield pa.record_batch(columns, ["owner", "code", "ids", "slots"])


def _build_duplicate_bitmaps(inbox: pa.Table) -> pa.Table:
    """Build a bitmap of duplicate fingerprints for each message, omitting messages that have none."""
    decoded = [golomb.decode(code) for code in inbox["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1,
        lengths_to_offsets([len(message) for message in decoded])[1:-1],
    )
    bitmaps = [
        np.packbits(mask, bitorder="little").view(np.int8) for mask in duplicate_masks
    ]
    responses = pa.table(
        {"message": inbox["message"], "bitmap": pa.array(bitmaps, pa.list_(pa.int8()))}
    )
    return responses.filter(pa.array([bool(mask.any()) for mask in duplicate_masks]))


def find_candidate_duplicate_ids(
    hashes: DataFrame, n_rows: int, false_alarm_rate: float
) -> DataFrame:
    """Return every ``id`` with a duplicate ``hash``, plus some false positives. ``n_rows`` may be approximate."""
    n_owners = max(
        num_blocks(n_rows, FINGERPRINTS_PER_TASK),
        hashes.sparkSession.sparkContext.defaultParallelism,
    )
    values_per_owner = round(num_blocks(n_rows, n_owners) / false_alarm_rate)
    fingerprints = hashes.selectExpr(
        "id",
        f"pmod(hash, {n_owners}) AS owner",
        f"pmod(hash DIV {n_owners}, {values_per_owner}) AS fingerprint",
    )
    schema = f"owner long, code binary, ids array<{dict(hashes.dtypes)['id']}>, slots array<int>"
    messages = fingerprints.mapInArrow(_encode_fingerprint_messages, schema)
    messages = store(messages.withColumn("message", F.monotonically_increasing_id()))
    messages_by_owner = messages.select("owner", "message", "code").groupBy("owner")
    bitmaps = messages_by_owner.applyInArrow(
        _build_duplicate_bitmaps, "message long, bitmap array<tinyint>"
    )
    candidate_ids_expr = "filter(ids, (id, at) -> getbit(bitmap[shiftright(slots[at], 3)], slots[at] & 7) = 1)"
    return messages.join(bitmaps, "message").selectExpr(
        f"explode({candidate_ids_expr}) AS id"
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_whitespace,
    doc_id: str = "doc_id",
    text: str = "text",
    false_alarm_rate: float = 0.001,
) -> DataFrame:
    """Flag exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` columns, replacing any existing ones.

    Rows are duplicates if their texts are identical after ``normalize``. The row with the most code points in its
    original text is kept; ties are broken by smallest id, nulls last. Null text is treated as empty, and texts are
    compared in full regardless of length. Identical rows are ordinary duplicates: each is returned and counted, and
    exactly one row per group is marked as kept. Other columns are unchanged, and empty input gives empty output.

    ``false_alarm_rate`` is the false positive rate: the fraction of unique texts that are shuffled unnecessarily.
    Halving it costs one extra bit per fingerprint, and it never affects the result.
    """
    original_text = F.coalesce(F.col(text), F.lit(""))
    hashes = docs.select(
        F.col(doc_id).alias("id"), F.xxhash64(normalize(original_text)).alias("hash")
    )
    candidate_docs, unique_docs = split_by_id(
        docs,
        doc_id,
        find_candidate_duplicate_ids(hashes, docs.count(), false_alarm_rate),
    )
    singleton_cols = {
        "keep_id": F.col(doc_id),
        "group_size": F.lit(1).cast("long"),
        "kept": F.lit(True),
    }

    precedence = F.struct(
        (-F.length(original_text)).alias("brevity"),
        F.isnull(doc_id).alias("nameless"),
        F.col(doc_id).alias("id"),
        F.monotonically_increasing_id().alias("serial"),
    )
    candidates = candidate_docs.select(
        F.struct("*").alias("row"),
        F.coalesce(normalize(original_text), F.lit("")).cast("binary").alias("content"),
        precedence.alias("precedence"),
    )
    candidates = store(candidates)
    groups = candidates.groupBy("content").agg(
        F.min("precedence").alias("first"), F.count("*").alias("size")
    )
    annotated_row = (
        F.col("row")
        .withField("keep_id", F.col("first.id"))
        .withField("group_size", F.col("size"))
        .withField("kept", F.col("precedence.serial") == F.col("first.serial"))
    )
    verified_docs = (
        lookup(candidates, groups, "content")
        .select(annotated_row.alias("row"))
        .select("row.*")
    )
    return unique_docs.withColumns(singleton_cols).union(verified_docs)


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_whitespace,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with their original columns unchanged."""
    wrapped_docs = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(text).alias("text"),
        F.struct("*").alias("original"),
    )
    return (
        find_exact_duplicates(wrapped_docs, normalize)
        .filter("kept")
        .select("original.*")
    )
