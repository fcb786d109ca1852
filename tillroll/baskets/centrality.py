"""Weighted PageRank on the product co-purchase graph."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.baskets.contents import (
    Baskets,
    get_basket_members,
    get_basket_sizes,
    find_large_baskets,
)
from tillroll.operators.joins import join_lookup
from tillroll.session import cached, checkpoint, checkpoint_measuring, release
from tillroll.sources.shop import Shop

MAX_ITERATIONS = 1_000
MEMBERS_PER_SHARD = 3_000_000
MAX_SHARDED_BASKET = 100_000
# Shards are hash-partitioned. Extra partitions reduce collisions, so most get their own task.
_PARTITIONS_PER_SHARD = 3


def product_copurchase_rank(
    shop: Shop, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Return the neighbour count and PageRank score of each co-purchased product.

    An edge's weight is the number of baskets containing both products. Iteration stops once every
    score's relative error is guaranteed to be within ``tolerance``.
    """
    members = get_basket_members(shop.items)
    members = checkpoint(
        join_lookup(members, get_basket_sizes(members).filter("size > 1"), ["order_id"])
    )
    scores = _compute_pagerank(members, damping, tolerance)
    return _count_neighbours(members.drop("size")).join(scores, "product_id")


def _compute_pagerank(
    members: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute PageRank without generating pairs, so each iteration is linear in ``members``.

    Whole baskets are assigned to shards once and cached. Each iteration shuffles only one value per
    product to and from each shard. Baskets larger than ``MAX_SHARDED_BASKET`` use joins instead.
    """
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, members.count() // MEMBERS_PER_SHARD + 1)
    shard = F.pmod(F.xxhash64("order_id"), F.lit(num_shards)).cast("int")
    members = members.withColumn(
        "shard", F.when(F.col("size") <= MAX_SHARDED_BASKET, shard)
    )
    nodes, totals = checkpoint_measuring(
        members.groupBy("product_id", "shard")
        .agg(F.sum(F.col("size") - 1).alias("strength"))
        .groupBy("product_id")
        .agg(
            F.sum("strength").alias("strength"), F.collect_list("shard").alias("shards")
        )
        .withColumn("shards", F.sort_array("shards")),
        count=F.count("*"),
        strength=F.sum("strength"),
    )
    if not totals["count"]:
        return nodes.select("product_id", F.lit(0.0).alias("score"))

    unsharded = members.filter(F.col("size") > MAX_SHARDED_BASKET)
    has_unsharded = not unsharded.isEmpty()
    num_partitions = num_shards * _PARTITIONS_PER_SHARD
    sharded = (
        members.drop("size")
        .filter(F.isnotnull("shard"))
        .repartition(num_partitions, "shard")
    )
    with cached(sharded.sortWithinPartitions("shard", "order_id")) as cached_members:

        def compute_inflows(contributions: DataFrame) -> DataFrame:
            partial_inflows = _compute_inflows_by_shard(
                contributions, cached_members, num_partitions
            )
            if has_unsharded:
                partial_inflows = partial_inflows.unionByName(
                    _compute_inflows_by_join(contributions, unsharded)
                )
            return partial_inflows.groupBy("product_id").agg(
                F.sum("inflow").alias("inflow")
            )

        return _run_power_iteration(nodes, totals, compute_inflows, damping, tolerance)


def _run_power_iteration(
    nodes: DataFrame,
    totals: dict,
    compute_inflows: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Run power iteration. ``compute_inflows`` sums each product's incoming rank contributions."""
    teleport = (1 - damping) / totals["count"]
    stationary = F.col("strength") / totals["strength"]
    # Propagated through all later iterations, a residual of `teleport` sums to the exact score, and
    # one of (1 - damping) * stationary sums to `stationary`, the undamped stationary distribution.
    # This bounds the remaining error.
    scaled_residual = F.abs(F.col("score") - F.col("previous")) / (
        teleport + (1 - damping) * stationary
    )

    scores = nodes.withColumn("score", teleport + damping * stationary)
    previous_checkpoint = nodes
    for _ in range(MAX_ITERATIONS):
        contributions = scores.select(
            "product_id", "shards", F.expr("score / strength").alias("offer")
        )
        scores, metrics = checkpoint_measuring(
            scores.select(*nodes.columns, F.col("score").alias("previous"))
            .join(compute_inflows(contributions), "product_id")
            .withColumn("score", teleport + damping * F.col("inflow"))
            .drop("inflow"),
            change=F.max(scaled_residual),
            settled_per_score=F.max(stationary / F.col("score")),
        )
        release(previous_checkpoint)
        previous_checkpoint = scores
        if metrics["change"] * (1 + metrics["settled_per_score"]) <= tolerance:
            return scores.select("product_id", "score")
    raise RuntimeError(f"PageRank did not settle within {MAX_ITERATIONS} passes")


def _compute_inflows_by_shard(
    contributions: DataFrame, members: DataFrame, num_partitions: int
) -> DataFrame:
    """Sum the rank contributions from each product's neighbours per shard, as ``inflow``.

    In each basket, a product receives the sum of all members' contributions minus its own.
    """

    def compute_shard_inflows(
        shard_members: pa.Table, shard_contributions: pa.Table
    ) -> pa.Table:
        product_idx = pc.index_in(
            shard_members["product_id"], shard_contributions["product_id"]
        ).to_numpy()
        basket_idx = (
            shard_members["order_id"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        own_contribution = shard_contributions["offer"].to_numpy()[product_idx]
        inflow = np.bincount(
            product_idx,
            np.bincount(basket_idx, own_contribution)[basket_idx] - own_contribution,
            len(shard_contributions),
        )
        return pa.table(
            {"product_id": shard_contributions["product_id"], "inflow": inflow}
        )

    contributions_by_shard = contributions.select(
        F.explode("shards").alias("shard"), "product_id", "offer"
    )
    cogrouped = members.groupBy("shard").cogroup(
        contributions_by_shard.repartition(num_partitions, "shard").groupBy("shard")
    )
    return cogrouped.applyInArrow(
        compute_shard_inflows, "product_id bigint, inflow double"
    )


def _compute_inflows_by_join(contributions: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each product's ``inflow`` per basket without loading a whole basket into one task."""
    member_contributions = members.join(contributions, "product_id")
    basket_totals = member_contributions.groupBy("order_id").agg(
        F.sum("offer").alias("pooled")
    )
    inflow = (F.col("pooled") - F.col("offer")).alias("inflow")
    return join_lookup(member_contributions, basket_totals, ["order_id"]).select(
        "product_id", inflow
    )


def _count_neighbours(members: DataFrame) -> DataFrame:
    """Count the distinct products that share a basket with each product.

    Products in exactly the same large baskets form an equivalence class (``kind``) and co-occur
    with the same products there, so large baskets only need pairs of classes, not of products.
    """
    large_baskets, metrics = checkpoint_measuring(
        find_large_baskets(members), orders=F.count("*")
    )
    edges = _build_edges(members.join(large_baskets, "order_id", "left_anti"))
    if not metrics["orders"]:
        return edges.groupBy("product_id").agg(F.count("*").alias("neighbours"))

    large_basket_members = members.join(large_baskets, "order_id", "left_semi")
    class_id = F.bit_xor(F.xxhash64("order_id")).alias("kind")
    product_classes = checkpoint(
        large_basket_members.groupBy("product_id").agg(class_id)
    )
    basket_classes = (
        large_basket_members.join(product_classes, "product_id")
        .select("order_id", "kind")
        .distinct()
    )
    class_edges = checkpoint(
        _build_edges(basket_classes.toDF("order_id", "product_id"))
        .union(product_classes.select("kind", "kind").distinct())
        .toDF("kind", "other_kind")
    )
    class_sizes = product_classes.groupBy(F.col("kind").alias("other_kind")).count()
    edges_by_class = join_lookup(class_edges, class_sizes, ["other_kind"]).groupBy(
        "kind"
    )
    large_basket_degrees = join_lookup(
        product_classes, edges_by_class.agg((F.sum("count") - 1).alias("met")), ["kind"]
    )
    small_basket_only_edges = (
        join_lookup(edges, product_classes, ["product_id"], "left")
        .join(product_classes.toDF("other", "other_kind"), "other", "left")
        .join(class_edges, ["kind", "other_kind"], "left_anti")
        .withColumn("met", F.lit(1))
    )
    partial_degrees = small_basket_only_edges.unionByName(
        large_basket_degrees, allowMissingColumns=True
    )
    return partial_degrees.groupBy("product_id").agg(F.sum("met").alias("neighbours"))


def _build_edges(members: DataFrame) -> DataFrame:
    """Return the distinct co-purchase edges (``product_id``, ``other``) in both directions."""
    pairs = Baskets(members).pairs().drop("order_id").distinct()
    bidirectional_expr = (
        "stack(2, product_a, product_b, product_b, product_a) AS (product_id, other)"
    )
    return pairs.selectExpr(bidirectional_expr)
