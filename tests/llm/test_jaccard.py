"""Tests that the Jaccard similarity join finds every pair and scales linearly on large clusters and boilerplate."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fallow.llm import jaccard, jaccard_candidates, jaccard_tiles, reports
from fallow.llm.jaccard import (
    drop_near_duplicates,
    groups_with_link_counts,
    similar_pairs,
    similarity_groups,
)
from fallow.llm.parity import ShingleSets, Similarity, folded_sketches
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, random_words, read_texts, with_extra_columns


def get_shingles(text: str, width: int = 5) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.encode().lower().decode())
    return (
        {" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(
    texts: dict[int, str], width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    shingle_sets = {
        doc_id: get_shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    pair_stats = (
        (a, b, n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in intersection_sizes.items()
    )
    return sorted(
        (a, b, n / union_size)
        for a, b, n, union_size in pair_stats
        if n >= threshold * union_size
    )


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b, _ in brute_force_similar_pairs(texts):
        if b not in clusters[a]:
            clusters[a] |= clusters[b]
            clusters |= dict.fromkeys(clusters[b], clusters[a])
    return [
        (i, len(get_shingles(texts[i])), min(clusters[i]), len(clusters[i]))
        for i in sorted(texts)
    ]


def generate_near_duplicates(seed: int) -> dict[int, str]:
    """Generate texts by successive random edits, so many pairs fall near the threshold and band boundaries."""
    rng, texts = random.Random(seed), []
    for length in (2, 6, 9, 14, 40, 120, 131, 140, 250, 270):
        variants = [random_words(rng, length)]
        for _ in range(29):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + length // 35)):
                pos = rng.choice([len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 2)] = random_words(
                    rng, rng.randint(0, 3)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return dict(enumerate(texts))


def get_keys_by_band(sketches, row_index: int) -> dict[int, tuple[set[int], int]]:
    """Map each band of a text to its keys and spare key count. A similar text must share more keys than that count."""
    keys = np.split(sketches.keys, sketches.key_offsets[1:-1])
    return {
        sketches.bands[i]: (set(keys[i]), sketches.spares[i])
        for i in np.flatnonzero(sketches.text_rows == row_index)
    }


@settings(deadline=None)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([0.3, 0.8, 0.95, 1]),
    st.sampled_from([2**20, 2**64]),
)
def test_shared_keys_exceed_spare_key_counts_at_threshold(
    num_shared, split_ratio, threshold, hash_range
):
    # The smaller hash range puts all shingles in a single segment.
    similarity = Similarity(threshold=threshold)
    num_different = int(num_shared / similarity.threshold) - num_shared
    hashes = np.random.default_rng(num_shared).permutation(4096).astype(
        np.uint64
    ) * np.uint64(hash_range // 4096)
    hashes ^= np.random.default_rng(0).integers(0, hash_range // 4096, 4096, np.uint64)
    num_left_only = round(split_ratio * num_different)
    pair = [
        np.sort(hashes[: num_left_only + num_shared]),
        np.sort(hashes[num_left_only : num_shared + num_different]),
    ]
    shingle_sets = ShingleSets(np.concatenate(pair), np.cumsum([0, *map(len, pair)]))
    sketches = similarity.sketches(pa.array(["first", "second"]), shingle_sets)
    left_bands = get_keys_by_band(sketches, 0)
    right_bands = get_keys_by_band(sketches, 1)
    band = max(min(left_bands), min(right_bands))
    assert len(left_bands[band][0] & right_bands[band][0]) > max(
        left_bands[band][1], right_bands[band][1]
    )
    bits = folded_sketches(shingle_sets, int(band))
    assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= num_different


def test_near_duplicate_report_matches_brute_force(spark, corpus_dir):
    assert collect_sorted_rows(
        reports.near_duplicate_groups(spark, corpus_dir)
    ) == brute_force_clusters(read_texts(corpus_dir))


def test_clusters_near_threshold_chains_across_tiles_and_partitions(spark, monkeypatch):
    monkeypatch.setattr(jaccard_tiles, "BLOCK_TEXTS", 3)
    monkeypatch.setattr(jaccard_candidates, "KEYS_PER_OWNER", 1000)
    texts = generate_near_duplicates(seed=1)
    assert collect_sorted_rows(
        similarity_groups(documents(spark, texts.items()).repartition(5))
    ) == brute_force_clusters(texts)


def test_finds_all_pairs_with_custom_shingle_width_and_threshold(spark):
    texts = dict(enumerate(sorted(set(generate_near_duplicates(seed=2).values()))))
    expected = brute_force_similar_pairs(texts, 3, Fraction(2, 3))
    assert any(score == 2 / 3 for _, _, score in expected)
    assert (
        collect_sorted_rows(
            similar_pairs(
                documents(spark, texts.items()), Similarity(3, Fraction(2, 3))
            )
        )
        == expected
    )


def test_counts_each_link_once_across_tiles_neighbourhoods_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_tiles, "BLOCK_TEXTS", 4)
    originals = list(generate_near_duplicates(seed=6).values())
    texts = dict(enumerate([*originals, *originals[:60], *originals[:20], "", "", " "]))
    link_counts = Counter(
        doc_id for a, b, _ in brute_force_similar_pairs(texts) for doc_id in (a, b)
    )
    result_df = groups_with_link_counts(
        with_extra_columns(documents(spark, texts.items()), "n_links", "copies")
    )
    assert collect_sorted_rows(result_df) == [
        (*row, link_counts[row[0]]) for row in brute_force_clusters(texts)
    ]


def test_link_counts_handle_duplicate_rows_null_ids_and_empty_input(spark):
    text = "one two three four five six seven eight"
    docs_df = documents(
        spark,
        [
            (2, text),
            (2, text),
            (2, "other"),
            (None, f"{text} nine"),
            (4, None),
            (4, None),
        ],
    )
    expected = [(None, 2), (2, 0), (2, 2), (2, 2), (4, 0), (4, 0)]
    assert (
        collect_sorted_rows(groups_with_link_counts(docs_df), "doc_id", "n_links")
        == expected
    )
    assert groups_with_link_counts(docs_df.limit(0)).collect() == []


def test_large_cluster_and_shared_boilerplate_produce_few_candidates(spark):
    rng = random.Random(3)
    original = random_words(rng, 150)
    boilerplate = random_words(rng, 80)
    variants = [
        original[: n % 150] + random_words(rng, 1) + original[n % 150 + 1 :]
        for n in range(1000)
    ]
    boilerplate_docs = [boilerplate + random_words(rng, 100) for _ in range(1000)]
    docs_df = documents(
        spark, enumerate(map(" ".join, [original, *variants, *boilerplate_docs]))
    )
    profiles_df = docs_df.select(
        "doc_id", jaccard_candidates.profile("text", Similarity()).alias("profile")
    )
    neighbourhoods_df = jaccard_candidates.build_neighbourhoods(
        docs_df, profiles_df.selectExpr("doc_id AS node", "profile.*"), Similarity()
    )
    members = [row.node for row in neighbourhoods_df.collect()]
    assert set(members) == set(range(1001))
    assert len(members) < 8 * 1001


def test_avoids_pairwise_comparison_of_templated_documents(spark, monkeypatch):
    rng, candidate_dfs = random.Random(4), []
    template = random_words(rng, 100)
    texts = {
        doc_id: " ".join(template + random_words(rng, rng.randint(4, 30)))
        for doc_id in range(300)
    }

    def capture_candidates(*args):
        candidate_dfs.append(jaccard_candidates.remaining_meetings(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(jaccard, "remaining_meetings", capture_candidates)
    clusters = collect_sorted_rows(similarity_groups(documents(spark, texts.items())))
    assert clusters == brute_force_clusters(texts)
    assert sum(size == 1 for *_, size in clusters) > 100 > candidate_dfs[0].count()


def test_unmatched_node_is_compared_only_with_cluster_members_within_size_bound(spark):
    words = random_words(random.Random(5), 200)
    # "stray" shares 80 of its 100 shingles, so it matches the text with exactly those 80 but cannot match a larger one.
    texts = {
        b"stray": words[:104],
        b"within": words[:84],
        b"beyond": words[:84] + words[-1:],
    }
    rows = [
        (serial, node, " ".join(text), len(text) - 4)
        for serial, (node, text) in enumerate(texts.items())
    ]
    nodes_df = spark.createDataFrame(
        rows, "serial long, node binary, text string, n_shingles long"
    )
    members_df = nodes_df.selectExpr(
        "0L AS hood", "7L AS band", "node", "n_shingles", "serial = 0 AS group"
    )
    candidates_df = jaccard_candidates.remaining_meetings(
        members_df, nodes_df.drop("n_shingles"), Similarity()
    )
    assert collect_sorted_rows(candidates_df, "node", "asks", "mutual") == [
        (b"stray", True, False),
        (b"within", False, False),
    ]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    text = "one two three four five six seven eight"
    rows = [
        (2, text),
        (2, text),
        (2, "other"),
        (None, text.upper()),
        (3, f"{text} nine"),
    ]
    rows += [(4, None), (5, " "), (5, " ")]
    docs_df = with_extra_columns(
        documents(spark, rows), "node", "group", "wins", "profile", "first"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (2, text),
        (2, "other"),
        (4, None),
        (5, " "),
        (5, " "),
    ]
