"""Tests for generic operators against brute-force results, using small blocks so that groups span many of them."""

from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise
from math import ceil, prod
from random import Random

import pytest
from pyspark.sql import functions as F

from fallow.operators import bloom, graph, keyed, matching, ordered, paths, timeline
from fallow.operators.activity import activity_summary
from fallow.operators.attributes import pivot_attributes
from fallow.operators.gaps import login_gaps
from fallow.operators.matching import best_matches
from fallow.operators.paths import nearest_sources
from fallow.sources.scratch import materialize
from fallow.sources.tables import Tables
from tests.awkward import SKEWED_ENTITY_NAME
from tests.helpers import create_dataframe, sort_rows, collect_sorted_rows

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "bigint"}
LINK_SCHEMA = {"entity_id": "bigint", "token": "string"}
TOKEN_SCHEMA = {
    "entity_id": "bigint",
    "seeking": "boolean",
    "kind": "string",
    "token": "string",
}
INTERVAL_SCHEMA = {
    "entity_name": "string",
    "start": "timestamp_ntz",
    "end": "timestamp_ntz",
}


@pytest.fixture(scope="module")
def logins(spark, awkward_dir):
    return Tables(spark, awkward_dir).logins


@pytest.fixture(scope="module")
def log_by_name(logins) -> dict[str, list]:
    rows_by_name = defaultdict(list)
    for row in logins.dropna(subset=["entity_name", "login_at"]).collect():
        rows_by_name[row.entity_name].append(row)
    return dict(rows_by_name)


@pytest.fixture(scope="module")
def spans(log_by_name) -> list[tuple]:
    """Return intervals bounded by login times, including empty, reversed, duplicate, null-name and open-ended ones."""
    rng = Random(5)
    timestamps = [row.login_at for row in log_by_name[SKEWED_ENTITY_NAME]] + [None] * 9
    names = (
        [SKEWED_ENTITY_NAME] * 150
        + rng.choices([*log_by_name, "unknown"], k=250)
        + [None]
    )
    rows = [(name, rng.choice(timestamps), rng.choice(timestamps)) for name in names]
    return rows + rows[:5]


def test_set_operations_compare_keys_only(spark):
    left_df = create_dataframe(
        spark, KEY_VALUE_SCHEMA, [(1, 10), (1, 11), (2, 20), (None, 0)]
    )
    right_df = create_dataframe(
        spark,
        {"key": "bigint", "other": "string"},
        [(2, "b"), (2, "b"), (3, "c"), (None, "n")],
    )
    assert collect_sorted_rows(keyed.restrict_to_keys(left_df, right_df, "key")) == [
        (2, 20)
    ]
    assert collect_sorted_rows(keyed.except_by_key(left_df, right_df, "key")) == [
        (None, 0),
        (1, 10),
        (1, 11),
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(
            keyed.flag_keys(left_df, right_df, "found", "key")
        )
    ] == [False, False, False, True]
    assert collect_sorted_rows(
        keyed.union_by_key(left_df, right_df, "key").filter("key > 1")
    ) == [(2, 20, None), (3, None, "c")]


@pytest.mark.parametrize(
    ("left", "right"),
    [("7", "7L"), ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE")],
)
def test_lookup_respects_type_coercion_and_collation(spark, left, right):
    assert (
        keyed.lookup(
            spark.sql(f"SELECT {left} AS key"),
            spark.sql(f"SELECT {right} AS key"),
            "key",
        ).count()
        == 1
    )


def test_pivot_concatenates_repeated_attributes_and_distinguishes_null_from_empty(
    spark,
):
    values = {
        "a": ["y", "x", "y", None, ""],
        "it's\\": [""],
        "c": [None],
        "unlisted": ["1", "2"],
    }
    df = create_dataframe(
        spark,
        "entity_attributes",
        [(1, 0, key, value) for key in values for value in values[key]],
    )
    pivoted_df = pivot_attributes(
        df, ["entity_id"], {"a": "a", "b": "it's\\", "c": "c", "d": "absent"}
    )
    assert collect_sorted_rows(pivoted_df, "a", "b", "c", "d", "key_count") == [
        (",x,y,y", "", None, None, 4)
    ]


def test_lag_and_lead_values_cross_block_boundaries(spark):
    rng = Random(1)
    groups = {
        key: sorted(rng.sample(range(-40, 40), size))
        for key, size in enumerate((1, 2, 5, 60))
    }
    df = create_dataframe(
        spark,
        KEY_VALUE_SCHEMA,
        [(key, value) for key, values in groups.items() for value in values],
    )
    result = ordered.with_neighbours(
        df, ["key"], "value", F.floor(F.col("value") / 4), ["value"]
    )
    assert collect_sorted_rows(
        result, "key", "value", "previous.value", "following.value"
    ) == [
        (key, *triple)
        for key, values in groups.items()
        for triple in zip(values, [None, *values], [*values[1:], None])
    ]


def test_quantiles_are_exact_across_blocks(spark):
    rng = Random(2)
    groups = {
        key: sorted(rng.choices(range(0, 10**6, 9973), k=size))
        for key, size in enumerate((1, 2, 10, 501))
    }
    df = create_dataframe(
        spark,
        KEY_VALUE_SCHEMA,
        [(key, value) for key, values in groups.items() for value in values],
    )
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10), "top": Fraction(1)}
    result = ordered.exact_quantiles(
        df.groupBy("key", "value").count(), ["key"], "value", "count", quantiles
    )
    assert collect_sorted_rows(result) == [
        (
            key,
            len(values),
            *(
                values[ceil(quantile * len(values)) - 1]
                for quantile in quantiles.values()
            ),
        )
        for key, values in groups.items()
    ]


def test_rows_are_numbered_across_partitions(spark):
    sorted_df = (
        spark.range(1000)
        .repartitionByRange(7, F.desc("id"))
        .sortWithinPartitions(F.desc("id"))
    )
    assert collect_sorted_rows(
        ordered.with_row_numbers(sorted_df, "place"), "id", "place"
    ) == [(n, 1000 - n) for n in range(1000)]


@pytest.mark.parametrize("logins_per_block", [3, 10**6])
def test_login_gaps_are_independent_of_block_size(
    logins, log_by_name, logins_per_block
):
    expected = [
        (name, (later - earlier) // timedelta(seconds=1))
        for name, rows in log_by_name.items()
        for earlier, later in pairwise(sorted({row.login_at for row in rows}))
    ]
    gaps = login_gaps(
        logins, activity_summary(logins), ["entity_name"], logins_per_block
    )
    assert collect_sorted_rows(gaps) == sort_rows(expected)


@pytest.mark.parametrize("max_joined", [0, 2, 1000], ids=["timeline", "mixed", "join"])
def test_interval_login_aggregates_match_brute_force(
    spark, logins, log_by_name, spans, max_joined
):
    expected = []
    for name, start, end in spans:
        timestamps = [
            row.login_at
            for row in log_by_name.get(name, [])
            if start and end and start <= row.login_at < end
        ]
        expected.append(
            (
                name,
                start,
                end,
                len(timestamps),
                min(timestamps, default=None),
                max(timestamps, default=None),
            )
        )
    result = timeline.with_logins_between(
        create_dataframe(spark, INTERVAL_SCHEMA, spans),
        logins,
        "start",
        "end",
        max_joined,
    )
    assert collect_sorted_rows(result) == sort_rows(expected)


@pytest.mark.parametrize("max_joined", [0, 2, 1000], ids=["timeline", "mixed", "join"])
def test_trailing_window_totals_match_brute_force(
    spark, logins, log_by_name, spans, max_joined
):
    expected = []
    for name, start, end in spans:
        rows = [
            row
            for row in log_by_name.get(name, [])
            if end and end - timedelta(days=30) <= row.login_at < end
        ]
        first_received_at = min(
            (row.received_at for row in rows if row.received_at), default=None
        )
        expected.append((name, start, end, len(rows) or None, first_received_at))
    measures = ["login_count", "first_received_at"]
    result = timeline.with_trailing_totals(
        create_dataframe(spark, INTERVAL_SCHEMA, spans),
        logins,
        "end",
        30,
        measures,
        max_joined,
    )
    assert collect_sorted_rows(result) == sort_rows(expected)


def generate_skewed_links(chain_length: int) -> list[tuple[int, str]]:
    """Generate a chain of shuffled IDs, a hub token shared by a third of the entities, and a sparse random subgraph."""
    rng = Random(4)
    ids = rng.sample(range(-500, 5000), 3 * chain_length)
    chain_ids, star_ids, sparse_ids = (ids[offset::3] for offset in range(3))
    links = {
        (entity, f"chain{index + offset}")
        for index, entity in enumerate(chain_ids)
        for offset in (0, 1)
    }
    links |= {(entity, "crowd") for entity in star_ids}
    links |= {
        (entity, f"t{rng.randrange(2 * len(sparse_ids))}")
        for entity in sparse_ids * 2 + star_ids[:3]
    }
    return sorted(links)


def compute_shortest_distances(
    start: int, links: list[tuple[int, str]]
) -> dict[int, int]:
    distances, frontier = {start: 0}, {start}
    while frontier:
        tokens = {token for entity, token in links if entity in frontier}
        frontier = {entity for entity, token in links if token in tokens} - set(
            distances
        )
        distances |= dict.fromkeys(frontier, max(distances.values()) + 1)
    return distances


def test_connected_components_handle_long_chains(spark):
    links, component_ids = generate_skewed_links(chain_length=400), {}
    for entity, _ in links:
        if entity not in component_ids:
            component_ids |= dict.fromkeys(
                compute_shortest_distances(entity, links), entity
            )
    result = graph.with_group_ids(create_dataframe(spark, LINK_SCHEMA, links), "token")
    assert collect_sorted_rows(result) == [
        (entity, token, component_ids[entity]) for entity, token in links
    ]


def test_nearest_sources_matches_bfs_and_breaks_ties_by_lowest_id(spark):
    rng = Random(9)
    links = generate_skewed_links(60) + sorted(
        {(n, f"t{rng.randrange(25)}") for n in range(6000, 6030) for _ in range(n % 7)}
    )
    source_ids = {
        entity for entity, token in links if token in ("chain0", "chain13", "t3", "t4")
    }
    nearest = {}
    for source_id in source_ids:
        for entity, hops in compute_shortest_distances(source_id, links).items():
            nearest[entity] = min(
                nearest.get(entity, (hops, source_id)), (hops, source_id)
            )
    sources = create_dataframe(spark, LINK_SCHEMA, zip(source_ids))
    result = nearest_sources(
        create_dataframe(spark, LINK_SCHEMA, links), "token", sources
    )
    expected = sorted(
        (entity, *route)
        for entity, route in nearest.items()
        if entity not in source_ids
    )
    assert collect_sorted_rows(result) == expected
    targets = create_dataframe(spark, LINK_SCHEMA, links).filter("entity_id % 4 = 0")
    result = nearest_sources(
        create_dataframe(spark, LINK_SCHEMA, links), "token", sources, targets
    )
    assert collect_sorted_rows(result) == [
        route for route in expected if route[0] % 4 == 0
    ]


def track_intermediate_row_counts(monkeypatch, module) -> list[int]:
    """Patch the module's `materialize` to append each intermediate table's row count to the returned list."""
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(module, "materialize", materialize_and_count)
    return row_counts


def test_nearest_sources_converges_quickly_on_long_chain_with_hub(spark, monkeypatch):
    chain = spark.range(401).selectExpr(
        "id AS entity_id", "explode(array(id, id + 1)) AS token"
    )
    hub_links = spark.range(1000, 102_000).selectExpr("id", "401L")
    row_counts = track_intermediate_row_counts(monkeypatch, paths)
    result = nearest_sources(
        chain.union(hub_links), "token", chain.filter("entity_id = 0")
    )
    assert collect_sorted_rows(result.groupBy("hops").count()) == [
        *((hops, 1) for hops in range(1, 401)),
        (401, 101_000),
    ]
    # Each iteration materializes two tables, and the first iteration eliminates the hub's leaf entities.
    assert len(row_counts) < 2 * 25 and max(row_counts[3:]) < 1000

    row_counts.clear()
    adjacent_result = nearest_sources(
        chain,
        "token",
        chain.filter("entity_id = 0"),
        wanted=chain.filter("entity_id = 1"),
    )
    assert collect_sorted_rows(adjacent_result) == [(1, 1, 0)] and len(row_counts) < 9


def test_nearest_sources_converges_quickly_on_layered_graph(spark, monkeypatch):
    # Each layer of three entities shares three tokens with the next, so every node has six neighbours.
    chain = spark.range(3 * 121).selectExpr(
        "id AS entity_id", "explode(sequence(0, 5)) AS step"
    )
    links = chain.selectExpr("entity_id", "entity_id DIV 3 * 3 + step AS token")
    row_counts = track_intermediate_row_counts(monkeypatch, paths)
    result = nearest_sources(links, "token", links.filter("entity_id < 3"))
    assert collect_sorted_rows(result) == [
        (entity, entity // 3, 0) for entity in range(3, 3 * 121)
    ]
    assert len(row_counts) < 2 * 45 and max(row_counts) <= 2 * links.count()


def test_best_matches_avoids_row_explosion_on_shared_tokens(spark, monkeypatch):
    token_counts = {"name": 300, "title": 20, "contact": 20, "users": 4}
    rows = [
        (n, n == 1, kind, str(token))
        for n in (1, 2)
        for kind, count in token_counts.items()
        for token in range(count)
    ]
    row_counts = track_intermediate_row_counts(monkeypatch, matching)
    matches = best_matches(
        create_dataframe(spark, TOKEN_SCHEMA, rows),
        {kind: {kind: 0.5} for kind in token_counts},
        0.5,
    )
    assert collect_sorted_rows(matches) == [
        (1, 2, 1 - 0.5**4, "name,title,contact,users")
    ]
    assert sum(row_counts) < 2 * len(rows)


def test_best_matches_equals_all_pairs_comparison(spark):
    rng = Random(6)
    facets = {"x": {"a": 0.6, "b": 0.45}, "y": {"c": 0.4}, "z": {"d": 0.25}}
    token_pools = {"a": range(150), "b": range(60), "c": range(20), "d": range(3)}
    tokens = {
        n: {
            kind: set(rng.sample(token_pools[kind], rng.randrange(3)))
            for kind in token_pools
        }
        for n in range(90)
    }

    def get_strongest_evidence(left_id: int, right_id: int) -> list[tuple[float, str]]:
        shared_kinds = (
            [
                (w, k)
                for k, w in kinds.items()
                if tokens[left_id][k] & tokens[right_id][k]
            ]
            for kinds in facets.values()
        )
        return [max(kinds) for kinds in shared_kinds if kinds]

    expected = []
    for query_id in range(0, 90, 2):
        non_match_prob, match_id = min(
            (prod(1 - weight for weight, _ in get_strongest_evidence(query_id, n)), n)
            for n in range(1, 90, 2)
        )
        if non_match_prob <= 0.5:
            evidence = ",".join(
                kind for _, kind in get_strongest_evidence(query_id, match_id)
            )
            expected.append(
                (query_id, match_id, round(1 - non_match_prob, 6), evidence)
            )
    rows = [
        (n, n % 2 == 0, kind, str(token))
        for n in tokens
        for kind in token_pools
        for token in tokens[n][kind]
    ]
    assert len({row[-1] for row in expected}) > 2
    assert (
        collect_sorted_rows(
            best_matches(create_dataframe(spark, TOKEN_SCHEMA, rows * 2), facets, 0.5)
        )
        == expected
    )


def test_full_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(300_000).select(
        "id", F.concat(F.lit("https://service"), "id").alias("name")
    )
    absent_df = bloom.filter_definitely_absent(
        df, "name", bloom.build_filter(df.filter("id < 200000"), "name")
    )
    min_absent_id, absent_count = absent_df.agg(F.min("id"), F.count("*")).first()
    assert min_absent_id >= 200_000 and absent_count >= 99_700
