"""Shortest paths between entities that are linked by a shared token.

Tokens and the entities' token sets are the nodes of a weighted graph, so entities with identical tokens collapse into
a single node. An arc ``node, other, length`` means that ``node`` is reachable from ``other``. An arc with a
``source_id`` comes directly from that source and is stored as a self-loop (``other`` equals ``node``).

Each iteration removes nodes and replaces their arcs with shortcuts between their neighbours, as in contraction
hierarchies (Geisberger et al., WEA 2008). It contracts the nodes nearest to the sources, as in Dijkstra's algorithm,
plus a fraction of the low-degree nodes. A chain therefore shrinks by a constant factor per iteration.

The degree threshold rises with the iteration count, so chains of higher-degree nodes shrink too. Contracting a node of
degree ``n`` multiplies its arcs by less than ``n``, and is only done after ``n`` iterations have rewritten them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallow.operators.keyed import except_by_key, lookup, restrict_to_keys
from fallow.sources.scratch import ScratchSeries, materialize

# Nodes up to this degree can be replaced by shortcut arcs without growing the graph much.
FEW_NEIGHBOURS = 4


def _token_sets(links: DataFrame, token: str) -> DataFrame:
    """Return ``entity_id, token_set``: a 128-bit hash of each entity's tokens, computed without collecting them."""
    hash_parts = (F.hex(F.bit_xor(F.xxhash64(F.lit(seed), token))) for seed in range(2))
    entity_tokens = links.select("entity_id", token).distinct()
    return entity_tokens.groupBy("entity_id").agg(
        F.concat_ws(":", *hash_parts).alias("token_set")
    )


def _initial_arcs(
    links: DataFrame, token: str, sources: DataFrame, token_sets: DataFrame
) -> DataFrame:
    """Build unit-length arcs from sources to their tokens, and in both directions between sets and their tokens."""
    set_node = F.struct(
        "token_set", F.lit(None).cast(links.schema[token].dataType).alias("token")
    )
    token_node = F.struct(
        F.lit(None).cast("string").alias("token_set"), F.col(token).alias("token")
    )
    source_tokens = (
        restrict_to_keys(links, sources)
        .groupBy(token)
        .agg(F.min("entity_id").alias("source_id"))
    )
    arc_structs = (
        F.struct(a.alias("node"), b.alias("other"))
        for a, b in ((set_node, token_node), (token_node, set_node))
    )
    memberships = (
        lookup(links, token_sets, "entity_id").select("token_set", token).distinct()
    )
    membership_arcs = memberships.select(
        F.inline(F.array(*arc_structs)), F.lit(None).cast("bigint").alias("source_id")
    )
    return membership_arcs.union(
        source_tokens.select(token_node, token_node, "source_id")
    ).withColumn("length", F.lit(1))


def _select_nodes_to_contract(
    arcs: DataFrame, min_distance: int, iteration: int
) -> DataFrame:
    """Return ``node, ways``: the nodes to contract in this iteration, with their candidate shortest-path arcs.

    None of these arcs comes from another selected node, since only the lower-ranked of two neighbours is selected.
    """
    is_settled = (
        F.count_if(F.col("source_id").isNotNull() & (F.col("length") == min_distance))
        > 0
    )
    nodes = arcs.groupBy("node").agg(
        is_settled.alias("settled"),
        F.count_if(F.isnull("source_id")).alias("neighbours"),
    )
    rank = F.struct(
        ~F.col("settled"),
        F.isnull("node.token_set"),
        F.xxhash64("node", F.lit(iteration)),
    )
    max_degree = max(FEW_NEIGHBOURS, iteration)
    ranked_nodes = nodes.filter(f"settled OR neighbours <= {max_degree}").select(
        "node", "settled", rank.alias("rank")
    )
    incoming_arcs = lookup(arcs, ranked_nodes, "node").filter(
        "source_id IS NOT NULL OR NOT settled"
    )
    return (
        lookup(
            incoming_arcs,
            ranked_nodes.selectExpr("node AS other", "rank AS rival"),
            "other",
            "left",
        )
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("other", "length", "source_id")).alias("ways"),
            F.expr(
                "bool_and(source_id IS NOT NULL OR rival IS NULL OR rank < rival)"
            ).alias("goes"),
        )
        .filter("goes")
        .drop("goes")
    )


def _contract_nodes(arcs: DataFrame, contracted_nodes: DataFrame) -> DataFrame:
    """Remove ``contracted_nodes`` from the graph, adding shortcut arcs that preserve all distances."""
    remaining_arcs = lookup(
        except_by_key(arcs, contracted_nodes, "node"),
        contracted_nodes.withColumnRenamed("node", "other"),
        "other",
        "left",
    )
    extended_arcs = remaining_arcs.withColumn(
        "way", F.explode_outer("ways")
    ).selectExpr(
        "node",
        "IF(way.source_id IS NULL, coalesce(way.other, other), node) AS other",
        "length + coalesce(way.length, 0) AS length",
        "coalesce(way.source_id, source_id) AS source_id",
    )
    valid_arcs = extended_arcs.filter("source_id IS NOT NULL OR other <> node")
    shortest_arcs = valid_arcs.groupBy("node", "other").agg(
        F.min(F.struct("length", "source_id")).alias("best")
    )
    return shortest_arcs.select("node", "other", "best.*")


def _resolve_routes(
    contracted_nodes: DataFrame, resolved_routes: DataFrame
) -> DataFrame:
    """Return ``node, route`` for the reachable nodes contracted in one iteration, using routes from later ones."""
    incoming_arcs = lookup(
        contracted_nodes.select("node", F.inline("ways")),
        resolved_routes.withColumnRenamed("node", "other"),
        "other",
        "left",
    )
    candidate_routes = incoming_arcs.selectExpr(
        "node",
        "length + coalesce(route.length, 0) AS length",
        "coalesce(source_id, route.source_id) AS source_id",
    )
    shortest_route = F.min(F.struct("length", "source_id")).alias("route")
    return (
        candidate_routes.filter("source_id IS NOT NULL")
        .groupBy("node")
        .agg(shortest_route)
    )


def _update_required_nodes(
    required_nodes: DataFrame, contracted_nodes: DataFrame
) -> DataFrame:
    """Return the required nodes, replacing each contracted node with the neighbours its route depends on."""
    dependencies = lookup(required_nodes, contracted_nodes, "node", "left").select(
        "node", F.inline_outer("ways")
    )
    return (
        dependencies.filter("source_id IS NULL")
        .selectExpr("coalesce(other, node) AS node")
        .distinct()
    )


def nearest_sources(
    links: DataFrame, token: str, sources: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Return ``entity_id, hops, source_id`` for each non-source entity reachable from ``sources``.

    Ties between the nearest sources are broken by lowest ``source_id``. There is no hop limit. If ``wanted`` is
    given, only those entities are returned, and the search stops as soon as their routes are determined.
    """
    links = materialize(links)
    token_sets = materialize(except_by_key(_token_sets(links, token), sources))
    arcs = materialize(_initial_arcs(links, token, sources, token_sets))
    contractions = []
    if wanted is not None:
        token_sets = restrict_to_keys(token_sets, wanted)
        required_nodes = restrict_to_keys(
            arcs.select("node", "node.token_set").dropna(), token_sets, "token_set"
        ).select("node")
    while (
        min_distance := arcs.filter("source_id IS NOT NULL")
        .agg(F.min("length"))
        .first()[0]
    ) is not None:
        contractions.append(
            materialize(
                _select_nodes_to_contract(arcs, min_distance, len(contractions))
            )
        )
        if (
            wanted is not None
            and (
                required_nodes := materialize(
                    _update_required_nodes(required_nodes, contractions[-1])
                )
            ).isEmpty()
        ):
            break
        arcs = materialize(_contract_nodes(arcs, contractions[-1]))
    route_batches = ScratchSeries(links.sparkSession)
    resolved_routes = arcs.select(
        "node", F.struct("length", "source_id").alias("route")
    ).limit(0)
    for contracted_nodes in reversed(contractions):
        route_batches.add(_resolve_routes(contracted_nodes, resolved_routes))
        resolved_routes = route_batches.read()
    reachable_sets = resolved_routes.filter("node.token_set IS NOT NULL")
    routes = reachable_sets.selectExpr(
        "node.token_set", "CAST(route.length DIV 2 AS int) AS hops", "route.source_id"
    )
    return lookup(token_sets, routes, "token_set").drop("token_set")
