"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical texts map to a single node. A pigeonhole join of parity sketches places any two similar nodes in a common
neighbourhood (a bucket of candidates). Within it, pairs are prefiltered by the Hamming distance of their sketches
and then verified on the shingles themselves.

Grouping only needs enough links to find the connected components. Every node is first compared with its
neighbourhood's leader, which resolves a near-duplicate cluster of any size in linear time. Nodes still outside their
neighbourhood's largest group are then compared with every member they could match, so no required link is missed.
Comparisons run in tiles of bounded size, and only verified links are emitted as rows.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallow.llm.arrays import sanitize_text
from fallow.llm.frames import split_by_id, store
from fallow.llm.jaccard_candidates import (
    build_neighbourhoods,
    profile,
    remaining_meetings,
)
from fallow.llm.jaccard_tiles import all_links, link_counts, spanning_links
from fallow.llm.parity import Similarity
from fallow.operators.graph import connected_components
from fallow.operators.keyed import lookup, restrict_to_keys

NEAR_DUPLICATE = Similarity()

_GROUP_COLUMNS = ("doc_id", "n_shingles", "first.doc_id AS component_id", "group_size")


class _Candidates(NamedTuple):
    """Each row's ``doc_id, node`` and profile, the neighbourhoods, and ``node, text, serial`` for their nodes."""

    profiles: DataFrame
    hoods: DataFrame
    texts: DataFrame


def _text_node_id(text: Column | str) -> Column:
    """Return the 128-bit content hash used as a text's node id."""
    return F.substring(F.unhex(F.sha2(sanitize_text(text), 256)), 1, 16)


def _find_candidates(
    docs: DataFrame, similarity: Similarity, doc_id: str, text: str
) -> _Candidates:
    df = docs.select(
        F.col(doc_id).alias("doc_id"),
        _text_node_id(text).alias("node"),
        sanitize_text(text).alias("text"),
    )
    profiles = store(
        df.withColumn("profile", profile("text", similarity)).select(
            "doc_id", "node", "profile.*"
        )
    )
    neighbourhoods = build_neighbourhoods(df, profiles, similarity)
    canonical_ids = (
        restrict_to_keys(profiles, neighbourhoods, "node")
        .groupBy("node")
        .agg(F.min("doc_id"))
        .drop("node")
    )
    texts = (
        split_by_id(df, "doc_id", canonical_ids)[0]
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return _Candidates(
        profiles,
        neighbourhoods,
        store(texts.withColumn("serial", F.monotonically_increasing_id())),
    )


def _merge_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``group`` with its connected component id, if it has one."""
    joined = lookup(df, components.withColumnRenamed("node", "group"), "group", "left")
    return joined.withColumn("group", F.coalesce("component", "group")).drop(
        "component"
    )


def _assign_groups(candidates: _Candidates, similarity: Similarity) -> DataFrame:
    """Return ``doc_id, node, n_shingles`` for every row, with its ``group_size`` and its group's ``first`` row."""
    profiles, neighbourhoods, texts = candidates
    neighbourhoods = neighbourhoods.withColumn("group", F.col("node"))
    leader_comparisons = neighbourhoods.selectExpr(
        "*", "leads AS asks", "true AS mutual"
    )
    leader_groups = store(
        connected_components(spanning_links(leader_comparisons, texts, similarity))
    )
    df = _merge_groups(
        profiles.filter("n_shingles > 0").withColumn("group", F.col("node")),
        leader_groups,
    )
    comparisons = remaining_meetings(
        _merge_groups(neighbourhoods.filter("NOT leads"), leader_groups),
        texts,
        similarity,
    )
    if not comparisons.isEmpty():
        df = _merge_groups(
            df, connected_components(spanning_links(comparisons, texts, similarity))
        )

    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "node")
    columns = ["doc_id", "node", "n_shingles"]
    df = store(df.select(*columns, "group"))
    groups = df.groupBy("group").agg(
        F.count("*").alias("group_size"), F.min(sort_key).alias("first")
    )
    empty_docs = profiles.filter("n_shingles = 0").select(*columns, F.lit(1), sort_key)
    return (
        lookup(df, groups, "group")
        .select(*columns, "group_size", "first")
        .union(empty_docs)
    )


def similarity_groups(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group similar documents, returning ``doc_id, n_shingles, component_id, group_size`` for every row.

    A group is a connected component of the similarity graph, identified by its smallest non-null id. The threshold
    is inclusive, and texts are never truncated. A text that is null or has no words forms a singleton group.
    Duplicate rows are treated like any other exact duplicate: each is returned and counted. Other columns are
    ignored, and empty input produces empty output.
    """
    return _assign_groups(
        _find_candidates(docs, similarity, doc_id, text), similarity
    ).selectExpr(*_GROUP_COLUMNS)


def groups_with_link_counts(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return :func:`similarity_groups` plus ``n_links``, the number of other similar rows, including exact duplicates.

    Links are counted during verification and never materialized as rows, and exact duplicates add no comparisons.
    However, every pair in a near-duplicate cluster must be verified, so runtime is quadratic in the cluster size.
    """
    candidates = _find_candidates(docs, similarity, doc_id, text)
    copies = (
        candidates.profiles.filter("n_shingles > 0")
        .groupBy("node")
        .agg(F.count("*").alias("copies"))
    )
    tile_counts = link_counts(
        candidates.hoods.join(copies, "node"), candidates.texts, similarity
    )
    totals = (
        tile_counts.union(copies.selectExpr("node", "copies - 1"))
        .groupBy("node")
        .agg(F.sum("links").alias("n"))
    )
    df = lookup(_assign_groups(candidates, similarity), totals, "node", "left")
    return df.selectExpr(*_GROUP_COLUMNS, "coalesce(n, 0) AS n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per group of :func:`similarity_groups`, choosing the smallest id (nulls last)."""
    grouped = _assign_groups(
        _find_candidates(docs, similarity, doc_id, text), similarity
    ).filter("group_size > 1")
    is_canonical = (F.col("node") == F.col("first.node")) & F.col("doc_id").eqNullSafe(
        F.col("first.doc_id")
    )
    flags = store(
        grouped.select(
            F.struct("doc_id", "node").alias("document"), is_canonical.alias("wins")
        ).distinct()
    )
    possible_duplicates, unique_docs = split_by_id(
        docs, doc_id, flags.select("document.doc_id")
    )
    # An id can be null or shared by several texts, so the join key combines the id and the content hash.
    join_key = F.struct(
        F.col(doc_id).alias("doc_id"), _text_node_id(text).alias("node")
    ).alias("document")
    flagged = lookup(
        possible_duplicates.select(join_key, F.struct("*").alias("row")),
        flags,
        "document",
        "left",
    )
    retained = store(flagged.filter("wins IS NOT FALSE"))
    deduplicated = (
        retained.filter("wins")
        .dropDuplicates(["document"])
        .union(retained.filter("wins IS NULL"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, other_id, similarity`` once for each pair of distinct, similar texts, smaller id first.

    Input is handled as in :func:`similarity_groups`, and exact duplicates are represented by their smallest id.
    Output size is quadratic in the size of a near-duplicate cluster, so prefer groups when clusters are large.
    """
    profiles, neighbourhoods, texts = _find_candidates(docs, similarity, doc_id, text)
    links = all_links(neighbourhoods, texts, similarity)
    for end in ("a", "b"):
        links = lookup(
            links,
            profiles.groupBy(F.col("node").alias(end)).agg(
                F.min("doc_id").alias(f"{end}_id")
            ),
            end,
        )
    ids = F.sort_array(F.array("a_id", "b_id"))
    return links.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity")
