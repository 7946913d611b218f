"""Find connected components of entities that share a token, such as a name or an email address.

``links`` has one row per ``entity_id`` and token. Entities that share a token are never joined pairwise,
so even a token shared by a third of all entities costs only one row per entity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallow.operators.keyed import lookup
from fallow.sources.scratch import materialize


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving nodes missing from ``labels`` unchanged."""
    joined = lookup(
        df,
        labels.select(F.col("node").alias(column), F.col("label").alias("_new")),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")


def _distinct_edges(pairs: DataFrame) -> DataFrame:
    """Deduplicate and materialize the undirected edges ``a, b``, dropping self-loops."""
    return materialize(
        pairs.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_hash_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node within two hops."""
    both_directions = F.expr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    directed_edges = edges.select(both_directions)

    def rank_by_hash(column: str) -> Column:
        return F.struct(
            F.xxhash64(column, F.lit(seed)).alias("rank"), F.col(column).alias("label")
        )

    one_hop_min = directed_edges.groupBy("node").agg(
        F.min(F.least(rank_by_hash("node"), rank_by_hash("other"))).alias("best")
    )
    two_hop_candidates = lookup(
        directed_edges, one_hop_min.withColumnRenamed("node", "other"), "other"
    )
    return two_hop_candidates.groupBy("node").agg(F.min("best")["label"].alias("label"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node, component`` for the edge list ``a, b``. A component's ID is its lowest node ID.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): nodes with the same label are
    merged until no edges remain. Each iteration shrinks the graph by a constant factor, so even a long chain
    takes a logarithmic number of iterations. Nodes that have only self-loops are excluded.
    """
    edges = _distinct_edges(pairs)
    label_stack = []
    while not edges.isEmpty():
        label_stack.append(materialize(_min_hash_labels(edges, seed=len(label_stack))))
        edges = _distinct_edges(
            _relabel(_relabel(edges, "a", label_stack[-1]), "b", label_stack[-1])
        )
    if not label_stack:
        return edges.selectExpr("a AS node", "b AS component")
    labels = label_stack.pop()
    while label_stack:
        labels = _relabel(label_stack.pop(), "label", labels)
    labels = materialize(labels)
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup(labels, component_ids, "label").select("node", "component")


def with_group_ids(links: DataFrame, token_col: str) -> DataFrame:
    """Add ``group_id`` to the links: the lowest ``entity_id`` transitively reachable through shared tokens."""
    links = materialize(links)
    hubs = (
        links.groupBy(token_col)
        .agg(F.min("entity_id").alias("b"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    components = connected_components(
        lookup(links, hubs, token_col).select(F.col("entity_id").alias("a"), "b")
    )
    joined = lookup(
        links, components.withColumnRenamed("node", "entity_id"), "entity_id", "left"
    )
    return materialize(
        joined.select(
            *links.columns, F.coalesce("component", "entity_id").alias("group_id")
        )
    )
