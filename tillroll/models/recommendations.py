"""Product recommendations for each customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import coalesce_zero
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import SkewAwareWindow
from tillroll.operators.rows import explode_sequence, spread
from tillroll.session import checkpoint, checkpoint_measuring
from tillroll.sources.shop import Shop

# Half-life of a purchase's contribution to product popularity.
HALF_LIFE_DAYS = 365
# Weight of the global preference prior, as an equivalent number of customer purchases.
PRIOR_PURCHASES = 6.0
# Only the heaviest buyers need candidates beyond this rank. Affects performance, not results.
LEADING_PLACES = 200

# Products are ranked per category, or across the whole catalogue when `overall` is true.
_RANKING_KEYS = ("overall", "category_id")


def product_recommendations(
    shop: Shop, cutoff: date = date(2025, 10, 1), n: int = 10
) -> DataFrame:
    """Return the ``n`` unpurchased products that each customer is most likely to buy next.

    A purchase is modelled as choosing a category, by a blend of customer and global preferences,
    and then a product by popularity. If a customer owns h products in a ranking, their top ``n``
    are within its first h + n. Only those candidates are scored, and the result is still the
    exact top ``n`` over the whole catalogue.
    """
    orders = shop.orders.filter(
        (F.col("order_date") < cutoff) & F.isnotnull("customer_id")
    )
    owned, metrics = checkpoint_measuring(
        shop.items.join(orders, "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.datediff(F.lit(cutoff), F.max("order_date")).alias("age"))
        .join(shop.products.select("product_id", "category_id"), "product_id"),
        owned=F.count("*"),
        customers=F.approx_count_distinct("customer_id"),
    )
    scored = _score_candidates(owned, n).unionByName(owned, allowMissingColumns=True)
    # These rows compress so well that size-based partitioning would put millions in one task.
    scored = spread(
        scored,
        "customer_id",
        "product_id",
        row_count=metrics["owned"] + n * metrics["customers"],
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        scored.groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnotnull("age")).alias("is_owned"),
        )
        .filter(~F.col("is_owned"))
        # Keep next to the filter so each task retains only n rows per customer before the shuffle.
        .withColumn("list_position", F.row_number().over(rank_window))
        .filter(F.col("list_position") <= n)
        .select("customer_id", "list_position", "product_id")
    )


def _score_candidates(owned: DataFrame, n: int) -> DataFrame:
    """Score the top products in every ranking that a customer has purchased from."""
    # Integer sums are order-independent, which keeps ties between products deterministic.
    recency_weight = F.ceil(
        1000 * F.pow(0.5, F.least(F.col("age") / HALF_LIFE_DAYS, F.lit(10)))
    )
    products = owned.groupBy("product_id", "category_id").agg(
        F.sum(recency_weight).alias("popularity")
    )
    products, totals = checkpoint_measuring(products, popularity=F.sum("popularity"))

    entries = _explode_ranking_scopes(products).withColumn(
        "descending", -F.col("popularity")
    )
    window = SkewAwareWindow(entries, ["descending", "product_id"], _RANKING_KEYS)
    rankings = checkpoint(window.row_number(entries, "place"))
    share = F.sum("popularity") / totals["popularity"]
    shares = entries.groupBy(*_RANKING_KEYS).agg(share.alias("share"))

    owned_count = F.col("count")
    preferences = (
        _explode_ranking_scopes(owned).groupBy("customer_id", *_RANKING_KEYS).count()
    )
    affinity = PRIOR_PURCHASES + F.when(F.col("overall"), 0).otherwise(
        owned_count / F.col("share")
    )
    rank_limits = join_lookup(preferences, shares, _RANKING_KEYS).select(
        "customer_id",
        *_RANKING_KEYS,
        affinity.alias("affinity"),
        (owned_count + n).alias("place"),
    )

    # Each ranking supplies n products scoring at least as high as the one at its rank limit, so
    # candidates below the customer's highest such lower bound can be pruned.
    join_keys = [*_RANKING_KEYS, "place"]
    score = F.col("affinity") * F.col("popularity")
    min_score = F.max(coalesce_zero(score)).over(Window.partitionBy("customer_id"))
    rank_limits = join_lookup(rank_limits, rankings, join_keys, "left").select(
        *rank_limits.columns, min_score.alias("floor")
    )
    return (
        _join_products_by_rank(explode_sequence(rank_limits, "place"), rankings)
        .filter(score >= F.col("floor"))
        .select("customer_id", "product_id", score.alias("score"))
    )


def _join_products_by_rank(candidates: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each candidate row to the product at its rank.

    Nearly all rows reference a top rank. These ranks are checkpointed separately in a table that
    does not grow with the catalogue, so Spark can broadcast it and avoid a shuffle and sort.
    """
    join_keys = [*_RANKING_KEYS, "place"]
    is_top_rank = F.col("place") <= LEADING_PLACES
    top_ranked = join_lookup(
        candidates.filter(is_top_rank),
        checkpoint(rankings.filter(is_top_rank)),
        join_keys,
    )
    return top_ranked.unionByName(
        join_lookup(
            candidates.filter(~is_top_rank), rankings.filter(~is_top_rank), join_keys
        )
    )


def _explode_ranking_scopes(rows: DataFrame) -> DataFrame:
    """Emit each row twice: once for its category ranking and once for the overall ranking."""
    exploded = rows.withColumn("overall", F.explode(F.lit([False, True])))
    return exploded.withColumn(
        "category_id", F.when(~F.col("overall"), F.col("category_id"))
    )
