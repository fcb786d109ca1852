"""Distributed product pair generation for baskets of any size.

A basket of n products has n(n - 1)/2 pairs. Large baskets are split into chunks so that no row or
task holds an entire one. Callers should first filter out or merge products whose pairs they do not
need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.operators.rows import spread
from tillroll.session import checkpoint, checkpoint_measuring, release

PRODUCTS_PER_PIECE = 250


def get_basket_members(items: DataFrame) -> DataFrame:
    """Return distinct (``order_id``, ``product_id``) rows, dropping those where either is null."""
    return items.select("order_id", "product_id").dropna().distinct()


def get_basket_sizes(members: DataFrame) -> DataFrame:
    """Count the products in each order's basket, as ``size``."""
    return members.groupBy("order_id").agg(F.count("*").alias("size"))


def find_large_baskets(members: DataFrame) -> DataFrame:
    """Return the ``order_id`` and ``size`` of each basket that is too large for one chunk."""
    return get_basket_sizes(members).filter(F.col("size") > PRODUCTS_PER_PIECE)


class Baskets:
    """Baskets built from :func:`get_basket_members` rows, checkpointed as chunks until released."""

    def __init__(self, members: DataFrame):
        self._large, metrics = checkpoint_measuring(
            find_large_baskets(members), orders=F.count("*")
        )
        self._any_cut = metrics["orders"] > 0
        chunk_id = F.pmod(
            F.xxhash64("product_id"), F.ceil(F.col("size") / PRODUCTS_PER_PIECE)
        )
        self._pieces = checkpoint(
            join_lookup(members, self._large, ["order_id"], "left")
            .groupBy("order_id", chunk_id.alias("piece"))
            .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
        )

    def pairs(self) -> DataFrame:
        """Return one row per ``order_id`` and product pair, with ``product_a`` < ``product_b``."""
        chunks = self._pieces
        remaining_products = F.slice("products", F.col("place") + 2, F.size("products"))
        pairs = chunks.select(
            "*", F.posexplode("products").alias("place", "product_a")
        ).select(
            "order_id", "product_a", F.explode(remaining_products).alias("product_b")
        )
        if self._any_cut:
            pairs = pairs.unionByName(
                _generate_cross_chunk_pairs(chunks.filter(F.isnotnull("piece")))
            )
        return pairs

    def release(self) -> None:
        """Release the checkpoints. Call only after all derived DataFrames are materialised."""
        release(self._large, self._pieces)


def _generate_cross_chunk_pairs(chunks: DataFrame) -> DataFrame:
    """Generate product pairs across a basket's chunks, partitioning the work by chunk pair."""
    chunk_pairs = (
        spread(chunks, "order_id", "piece")
        .join(chunks.toDF("order_id", "other_piece", "other_products"), "order_id")
        .filter(F.col("piece") < F.col("other_piece"))
    )
    return (
        spread(chunk_pairs, "order_id", "piece", "other_piece")
        .withColumn("one", F.explode("products"))
        .withColumn("other", F.explode("other_products"))
        .select(
            "order_id",
            F.least("one", "other").alias("product_a"),
            F.greatest("one", "other").alias("product_b"),
        )
    )
