"""Find each entity's best match using blocking, without approximation or pairwise comparison.

A *block* (the ``circle`` column) is a set of entities that share some tokens. It is identified by a digest of its
members, so all tokens and token combinations shared by the same entities map to one block.
"""

from collections.abc import Mapping, Sequence
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallow.operators.keyed import lookup, deduplicate_by_key
from fallow.sources.scratch import materialize

# Maps each independent facet of evidence to its token kinds and their weights between 0 and 1.
Facets = Mapping[str, Mapping[str, float]]


def _assign_candidate_blocks(
    df: DataFrame, group_cols: Sequence[str], blocking_cols: Sequence[str]
) -> DataFrame:
    """Replace ``blocking_cols`` of distinct rows with a block ID, keeping blocks with query and candidate entities."""
    key = [*group_cols, *blocking_cols]
    checksums = (F.bit_xor(F.xxhash64(F.lit(seed), "entity_id")) for seed in range(2))
    blocks = df.groupBy(*key).agg(
        F.array(F.count("*"), *checksums).alias("digest"),
        F.expr("bool_or(seeking) AND bool_or(NOT seeking) AS on_both"),
    )
    members = lookup(df, blocks.filter("on_both"), key)
    return members.selectExpr(
        "entity_id", "seeking", *group_cols, "digest AS circle"
    ).distinct()


def _shared_evidence(tokens: DataFrame, facets: Facets, min_score: float) -> DataFrame:
    """Return ``entity_id, seeking, kinds, doubt, circle`` for blocks whose tokens, one per facet, reach ``min_score``.

    Blocks are refined one facet at a time. A block is pruned as soon as it lacks query or candidate entities, or
    can no longer reach ``min_score``. ``doubt`` is the complement of the score, ``product(1 - weight)``.
    """
    token_blocks = materialize(
        _assign_candidate_blocks(materialize(tokens.distinct()), ["kind"], ["token"])
    )
    viable_blocks = None
    remaining_facets = dict(facets)
    for facet, weights in facets.items():
        complement = F.coalesce(
            *(
                F.when(F.col("kind") == kind, 1 - weight)
                for kind, weight in weights.items()
            )
        )
        facet_blocks = token_blocks.filter(F.col("kind").isin(*weights))
        blocks = facet_blocks.select(
            "entity_id",
            "seeking",
            F.array("kind").alias("kinds"),
            complement.alias("doubt"),
            "circle",
        )
        if viable_blocks is not None:
            refined = lookup(
                viable_blocks,
                facet_blocks.selectExpr("entity_id", "kind", "circle AS other"),
                "entity_id",
            )
            refined = refined.withColumns(
                {
                    "kinds": F.array_append("kinds", F.col("kind")),
                    "doubt": F.col("doubt") * complement,
                }
            )
            blocks = blocks.union(viable_blocks).union(
                _assign_candidate_blocks(
                    refined, ["kinds", "doubt"], ["circle", "other"]
                )
            )
        del remaining_facets[facet]
        min_remaining_complement = prod(
            1 - max(weights.values()) for weights in remaining_facets.values()
        )
        viable_blocks = materialize(
            blocks.filter(
                F.round(1 - F.col("doubt") * min_remaining_complement, 6) >= min_score
            )
        )
    return viable_blocks


def best_matches(tokens: DataFrame, facets: Facets, min_score: float) -> DataFrame:
    """Return ``entity_id, match_id, score, evidence`` for each query entity whose best match reaches ``min_score``.

    ``tokens`` has ``entity_id, seeking, kind, token``; ``seeking`` is true for query entities and false for
    candidates. A pair scores ``1 - product(1 - weight)`` over the highest-weighted kind of each facet in which
    they share a token. Ties are broken by the lowest ID.

    Candidates are reduced to the lowest ID per block before the join, so even a very common token
    costs only one row per entity.
    """
    blocks = _shared_evidence(tokens, facets, min_score)
    candidates = (
        blocks.filter("NOT seeking")
        .groupBy("circle")
        .agg(F.min("entity_id").alias("match_id"))
    )
    matches = lookup(blocks.filter("seeking"), candidates, "circle").selectExpr(
        "entity_id",
        "match_id",
        "round(1 - doubt, 6) AS score",
        "array_join(kinds, ',') AS evidence",
    )
    return deduplicate_by_key(
        matches, "entity_id", F.struct(-F.col("score"), "match_id")
    )
