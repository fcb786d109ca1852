"""Sales and returns reports by product and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.cleaning.catalogue import (
    get_categorized_products,
    product_profit,
    aggregate_sales_by_product,
)
from tillroll.functions import rules
from tillroll.functions.numbers import RATE_TYPE, TOTAL_TYPE, mean, coalesce_zero, ratio
from tillroll.operators.ordering import SkewAwareWindow, with_dense_rank
from tillroll.operators.rows import sum_by_label
from tillroll.session import checkpoint
from tillroll.sources.shop import Shop


def _aggregate_sales_and_returns(shop: Shop) -> DataFrame:
    """Aggregate sales per product and count the returns that reference its order items."""
    return_counts = shop.returns.groupBy("order_item_id").agg(
        F.count("*").alias("returns")
    )
    items = shop.items.join(return_counts, "order_item_id", "left")
    return aggregate_sales_by_product(
        items, coalesce_zero(F.sum("returns")).alias("returns_count")
    )


def product_sales(shop: Shop) -> DataFrame:
    """Return the name, category, revenue, units and profit of each catalogued product sold."""
    return (
        aggregate_sales_by_product(shop.items)
        .join(get_categorized_products(shop), "product_id")
        .select(
            "product_id",
            "product_name",
            "category_name",
            "revenue_gbp",
            "units_sold",
            product_profit().alias("profit_gbp"),
        )
    )


def _product_revenue(shop: Shop) -> DataFrame:
    sales = shop.derived(product_sales)
    return sales.select(
        "product_id", "product_name", F.col("revenue_gbp").cast(TOTAL_TYPE)
    )


def category_performance(shop: Shop) -> DataFrame:
    """Sum revenue, units and gross profit per standardized category name, highest revenue first."""
    return sum_by_label(
        shop.derived(product_sales),
        "category_name",
        revenue_gbp=F.sum("revenue_gbp"),
        units_sold=F.sum("units_sold"),
        gross_profit_proxy_gbp=F.sum("profit_gbp"),
    ).orderBy(F.desc("revenue_gbp"), "category_name")


def return_rate_by_category(shop: Shop) -> DataFrame:
    """Compute returns per sold order item by category, highest rate first.

    The rate can exceed 1 because an order item can have multiple returns.
    """
    counts = sum_by_label(
        _aggregate_sales_and_returns(shop).join(
            get_categorized_products(shop), "product_id"
        ),
        "category_name",
        returns_count=F.sum("returns_count"),
        sold_order_items=F.sum("sold_order_items"),
    )
    rates = counts.withColumn(
        "return_rate", ratio("returns_count", "sold_order_items", RATE_TYPE)
    )
    return rates.orderBy(
        F.desc("return_rate"), F.desc("returns_count"), "category_name"
    )


def top_products_by_share(shop: Shop, max_rank: int = 15) -> DataFrame:
    """Return the top products by dense revenue rank, including ties, with their revenue share."""
    products = _product_revenue(shop)
    revenue_desc = F.desc("ranked_revenue")
    ranks = (
        products.select(F.col("revenue_gbp").alias("ranked_revenue"))
        .distinct()
        .orderBy(revenue_desc)
        .limit(max_rank)
        .withColumn("revenue_rank", F.row_number().over(Window.orderBy(revenue_desc)))
    )
    revenue = F.col("revenue_gbp")
    return (
        products.join(F.broadcast(ranks), revenue.eqNullSafe(F.col("ranked_revenue")))
        .withColumn("all_revenue", products.agg(F.sum(revenue)).scalar())
        .select(
            *products.columns,
            ratio(revenue * 100, "all_revenue", TOTAL_TYPE).alias("revenue_share_pct"),
            "revenue_rank",
        )
        .orderBy("revenue_rank", "product_id")
    )


def return_reasons(shop: Shop) -> DataFrame:
    """Rank return reasons by frequency and sum the refunds for each."""
    reasons = sum_by_label(
        shop.returns,
        "return_reason",
        returns_count=F.count("*"),
        refund_value_gbp=F.sum("refund_gbp").cast(TOTAL_TYPE),
    )
    # Reasons are free text, so rank the distinct counts to keep the unpartitioned window small:
    # n returns produce fewer than sqrt(2n) distinct counts.
    rank = F.row_number().over(Window.orderBy(F.desc("returns_count")))
    ranks = (
        reasons.select("returns_count")
        .distinct()
        .withColumn("return_reason_rank", rank)
    )
    return (
        reasons.join(ranks, "returns_count")
        .select(*reasons.columns, "return_reason_rank")
        .orderBy("return_reason_rank", "return_reason")
    )


def product_scorecard(shop: Shop) -> DataFrame:
    """Compute each product's sales, profit, returns, ratings and revenue rank in its category."""
    ratings = shop.reviews.groupBy("product_id").agg(
        F.count("*").alias("reviews"), mean(rules.valid_rating()).alias("avg_rating")
    )
    scorecards = checkpoint(
        shop.products.join(_aggregate_sales_and_returns(shop), "product_id", "left")
        .join(ratings, "product_id", "left")
        .select(
            "product_id",
            "category_id",
            coalesce_zero("sold_order_items").alias("sold_order_items"),
            coalesce_zero("units_sold").alias("units_sold"),
            coalesce_zero("revenue_gbp").cast(TOTAL_TYPE).alias("revenue_gbp"),
            coalesce_zero(product_profit())
            .cast(TOTAL_TYPE)
            .alias("gross_profit_proxy_gbp"),
            coalesce_zero("returns_count").alias("returns_count"),
            ratio("returns_count", "sold_order_items", RATE_TYPE).alias("return_rate"),
            coalesce_zero("reviews").alias("reviews"),
            "avg_rating",
        )
    )
    ranked = with_dense_rank(
        scorecards,
        "category_rank",
        -F.col("revenue_gbp"),
        unique="product_id",
        groups=["category_id"],
    )
    return ranked.withColumn("category_rank", F.col("category_rank").cast("int"))


def product_abc_classes(
    shop: Shop, a_below_pct: int = 80, b_below_pct: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign each an ABC class.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    revenue = F.col("revenue_gbp")
    total_revenue = F.col("all_revenue")
    products = checkpoint(
        _product_revenue(shop)
        .filter(revenue > 0)
        .select("product_id", revenue, (-revenue).alias("descending"))
    )
    running_totals = SkewAwareWindow(
        products, ["descending", "product_id"]
    ).running_totals(products, revenue_position=F.lit(1), cumulative=revenue)
    scaled_prior_revenue = (F.col("cumulative") - revenue) * 100
    return running_totals.withColumn(
        "all_revenue", products.agg(F.sum(revenue)).scalar()
    ).select(
        "product_id",
        revenue,
        "revenue_position",
        ratio(F.col("cumulative") * 100, total_revenue, RATE_TYPE).alias(
            "cumulative_share_pct"
        ),
        F.when(scaled_prior_revenue < total_revenue * a_below_pct, "A")
        .when(scaled_prior_revenue < total_revenue * b_below_pct, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
