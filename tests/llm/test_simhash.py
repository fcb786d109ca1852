"""Test SimHash fingerprints, BK-trees and connected components against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    tokenize_lowercase,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_rows
from tillroll.llm import bk_trees, simhash


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = tokenize_lowercase(text)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def find_components_brute_force(nodes, edges) -> dict[int, frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: frozenset(component) for node, component in components.items()}


def find_close_pairs(values, radius: int) -> list[tuple]:
    return [
        pair
        for pair in combinations(sorted(set(values)), 2)
        if distance(*pair) <= radius
    ]


def generate_fingerprint_clusters() -> list[int]:
    """Generate one large cluster, several small ones and a chain, also covering the sign bit."""
    rng = random.Random(0)
    values = {2**length - 1 for length in range(0, 65, 2)}
    for centre, size in ((rng.getrandbits(64), size) for size in (500, 30, 30, 2, 1)):
        bit_flips = (rng.sample(range(64), rng.randint(1, 4)) for _ in range(size))
        values |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    return sorted(map(signed, values))


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = np.array(generate_fingerprint_clusters())
    offsets = np.array([0, 1, 200, len(values)])
    parents, edge_distances = bk_trees.build_trees(values, offsets)
    assert [distance(int(a), int(b)) for a, b in zip(values, values[parents])] == list(
        edge_distances
    )
    assert len(set(zip(parents, edge_distances))) == len(values)

    roots = np.repeat(offsets[:-1], np.diff(offsets))
    matches = bk_trees.search_trees(
        values, parents, edge_distances, values, roots, radius
    ).tolist()
    trees = np.split(values, offsets[1:-1])
    expected = [
        pair for tree in trees for pair in find_close_pairs(tree.tolist(), radius)
    ]
    assert sorted((a, b) for a, b in matches if a < b) == expected


def test_splitting_oversized_shards_keeps_close_pairs_colocated(spark):
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": generate_fingerprint_clusters()})
    )
    shards = [
        row.members
        for row in simhash.shards(fingerprints_df, 2, max_size=100).collect()
    ]
    assert max(map(len, shards)) <= 100
    candidate_pairs = {pair for members in shards for pair in combinations(members, 2)}
    assert candidate_pairs >= set(find_close_pairs(generate_fingerprint_clusters(), 2))


@pytest.mark.parametrize(
    "radius, max_shard, broadcast_nodes", [(2, 4_096, 10**6), (3, 200, 0)]
)
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, radius, max_shard, broadcast_nodes
):
    values = generate_fingerprint_clusters()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    edges = collect_rows(
        simhash.find_similarity_edges(
            fingerprints_df, radius, max_shard, broadcast_nodes
        )
    )
    assert find_components_brute_force(values, edges) == find_components_brute_force(
        values, find_close_pairs(values, radius)
    )


def corpus() -> list[tuple]:
    rows = [(i, generate_text(i % 12, 900) + f" edit{i}" * (i % 5)) for i in range(60)]
    return [
        *rows,
        (70, "Two words"),
        (71, "two\nWORDS"),
        (None, generate_text(0, 900)),
        *EDGE_CASE_ROWS,
    ]


def find_groups_brute_force() -> list[list[tuple]]:
    """Return the (doc_id, fingerprint) rows of each component, with the row to keep first."""
    fingerprinted_rows = [(row[0], fingerprint(row[1])) for row in corpus()]
    values = [value for _, value in fingerprinted_rows]
    components = set(
        find_components_brute_force(values, find_close_pairs(values, 2)).values()
    )
    fingerprinted_rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
    return [
        [row for row in fingerprinted_rows if row[1] in component]
        for component in components
    ]


def test_document_fingerprints_and_components_match_brute_force(spark):
    groups = find_groups_brute_force()
    assert any(len({value for _, value in group}) > 1 for group in groups)
    expected = [(*row, g[0][0], len(g), row == g[0]) for g in groups for row in g]
    actual_df = simhash.find_near_duplicates(
        with_conflicting_columns(documents(spark, corpus()))
    )
    assert to_multiset(collect_rows(actual_df.drop("text_hash"))) == to_multiset(
        expected
    )


def test_deduplicate_keeps_one_row_per_component(spark):
    docs = with_conflicting_columns(documents(spark, corpus()))
    deduplicated_rows = collect_rows(simhash.deduplicate(docs))
    assert to_multiset(row[:1] for row in deduplicated_rows) == to_multiset(
        group[0][:1] for group in find_groups_brute_force()
    )
    assert set(deduplicated_rows) <= set(collect_rows(docs))
