"""Test market basket analyses against brute force, with and without chunked and huge baskets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    to_multiset,
    list_intermediate_tables,
    make_shop,
    collect_rows,
    collect_shuffle_metrics,
)
from tillroll.baskets import associations, centrality, contents
from tillroll.baskets.centrality import product_copurchase_rank


def make_mixed_baskets() -> list[list[int]]:
    rng = random.Random(0)
    weights = [1 / (n + 1) for n in range(40)]
    small_baskets = [
        rng.choices(range(40), weights, k=rng.randint(1, 6)) for _ in range(150)
    ]
    large_baskets = [
        rng.sample(range(-3, 45), size)
        for size in (9, 10, 13, 14, 15, 16, 17, 18, 19, 25, 30)
    ]
    return [*small_baskets, *large_baskets, list(range(200, 220)), [100, 101], [300]]


def make_star_and_path_baskets() -> list[list[int]]:
    """Build baskets for star and path graphs, where PageRank oscillates and converges slowly."""
    return [[0, n] for n in range(1, 30)] + [[n, n + 1] for n in range(50, 56)] * 2


def make_shop_from_baskets(spark, baskets):
    lines = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    lines += [(None, 1), (None, 2), (0, None), (9_999, None)]
    items = [
        {"order_item_id": n, "order_id": o, "product_id": p}
        for n, (o, p) in enumerate(lines)
    ]
    return make_shop(spark, order_items=items)


def count_itemsets(baskets, size) -> Counter:
    return Counter(
        ids for basket in baskets for ids in combinations(sorted(set(basket)), size)
    )


@pytest.fixture(params=["whole", "cut"])
def baskets(request, monkeypatch):
    if request.param == "cut":
        monkeypatch.setattr(contents, "PRODUCTS_PER_PIECE", 4)
    return make_mixed_baskets()


@pytest.mark.parametrize("min_orders", [1, 3, 5])
def test_product_pairs_match_brute_force(spark, baskets, min_orders):
    order_counts = {
        product: orders for (product,), orders in count_itemsets(baskets, 1).items()
    }
    expected = [
        (
            a,
            b,
            n,
            order_counts[a],
            order_counts[b],
            n / order_counts[a],
            n / order_counts[b],
            n * len(baskets) / (order_counts[a] * order_counts[b]),
        )
        for (a, b), n in count_itemsets(baskets, 2).items()
        if n >= min_orders
    ]
    pairs_df = associations.products_bought_together(
        make_shop_from_baskets(spark, baskets), min_orders
    )
    assert to_multiset(collect_rows(pairs_df)) == to_multiset(expected)


@pytest.mark.parametrize("one_order_in, needed", [(5_000, 5), (25, 7)])
def test_frequent_itemsets_match_brute_force(spark, baskets, one_order_in, needed):
    expected = [
        (",".join(map(str, ids)), size, orders, orders / len(baskets))
        for size in (2, 3, 4)
        for ids, orders in count_itemsets(baskets, size).items()
        if orders >= needed
    ]
    itemsets_df = associations.frequent_baskets(
        make_shop_from_baskets(spark, baskets), one_order_in=one_order_in
    )
    assert to_multiset(collect_rows(itemsets_df)) == to_multiset(expected)


def assert_solves_pagerank(spark, baskets):
    weights = count_itemsets(baskets, 2)
    products = sorted({product for pair in weights for product in pair})
    adjacency = np.zeros((len(products), len(products)))
    for (a, b), weight in weights.items():
        adjacency[products.index(a), products.index(b)] = weight
    adjacency += adjacency.T
    coefficients = np.eye(len(products)) - 0.85 * adjacency / adjacency.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(products), 0.15 / len(products))
    )

    ranks = sorted(
        collect_rows(product_copurchase_rank(make_shop_from_baskets(spark, baskets)))
    )
    assert [rank[:2] for rank in ranks] == list(
        zip(products, (adjacency > 0).sum(axis=0))
    )
    assert [rank[2] for rank in ranks] == pytest.approx(expected_scores, rel=1e-3)


def test_pagerank_matches_exact_solution(spark, baskets):
    assert_solves_pagerank(spark, baskets)


def test_slowly_converging_pagerank_retains_only_last_iteration(spark):
    tables_before = list_intermediate_tables(spark)
    assert_solves_pagerank(spark, make_star_and_path_baskets())
    assert len(list_intermediate_tables(spark) - tables_before) <= 5


def test_pagerank_handles_baskets_exceeding_shard_limit(spark, monkeypatch):
    monkeypatch.setattr(centrality, "MAX_SHARDED_BASKET", 15)
    assert_solves_pagerank(spark, make_mixed_baskets())


def test_pagerank_iteration_does_not_shuffle_order_lines(spark, monkeypatch, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_row_counts = []
    original_checkpoint = centrality.checkpoint_measuring

    def measure_and_checkpoint(df, **aggregates):
        if "score" in df.columns:
            shuffled_row_counts.append(
                sum(rows for _, rows, _ in collect_shuffle_metrics(df))
            )
        return original_checkpoint(df, **aggregates)

    monkeypatch.setattr(centrality, "checkpoint_measuring", measure_and_checkpoint)
    baskets = list(combinations(range(6), 3)) * 200
    assert_solves_pagerank(spark, baskets)
    assert 0 < max(shuffled_row_counts) < len(baskets)


def test_pagerank_excludes_products_without_copurchases(spark):
    assert product_copurchase_rank(
        make_shop_from_baskets(spark, [[1], [2, 2]])
    ).isEmpty()


@pytest.fixture
def pairs_formed(monkeypatch) -> list[int]:
    """Record the number of pairs generated by each ``Baskets.pairs`` call during the test."""
    counts = []
    original_pairs = contents.Baskets.pairs

    def generate_and_count_pairs(*args, **kwargs):
        pairs_df = original_pairs(*args, **kwargs)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(contents.Baskets, "pairs", generate_and_count_pairs)
    return counts


def test_huge_baskets_of_single_order_products_generate_no_pairs(spark, pairs_formed):
    shop = make_shop_from_baskets(
        spark, [range(start, start + 3_000) for start in range(0, 30_000, 3_000)]
    )
    assert associations.products_bought_together(shop).isEmpty()
    assert associations.frequent_baskets(shop).isEmpty()
    ranks = collect_rows(product_copurchase_rank(shop))
    assert to_multiset(rank[1:] for rank in ranks) == to_multiset(
        [(2_999, 1 / 30_000)] * 30_000
    )
    assert set(pairs_formed) == {0}


def test_huge_baskets_skip_pair_generation_but_count_toward_support(
    spark, pairs_formed
):
    huge_baskets = [range(start, start + 1_000) for start in range(0, 5_000, 1_000)] * 2
    singletons = [[product] for product in range(5_000)]
    pairs_df = associations.products_bought_together(
        make_shop_from_baskets(spark, [*huge_baskets, *singletons, [1, 2, 1_000]])
    )
    assert collect_rows(pairs_df.select("product_a", "product_b", "orders_both")) == [
        (1, 2, 3)
    ]
    assert pairs_formed == [3]
