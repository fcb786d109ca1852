"""Category name standardisation and order item enrichment from the product catalogue."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import match_key
from tillroll.schema import ITEMS
from tillroll.sources.shop import Shop

# Maps raw category names to canonical names.
CATEGORY_ALIASES = {
    "home and kitchen": "Home & Kitchen",
    "fashion": "Fashion",
    "beauty": "Beauty",
    "books and stationery": "Books & Stationery",
}


def categories_clean(
    shop: Shop, aliases: Mapping[str, str] = CATEGORY_ALIASES
) -> DataFrame:
    """Standardise raw category names using ``aliases``, falling back to ``category_name``."""
    raw_name_key = match_key("category_name_raw")
    alias_matches = [
        F.when(raw_name_key == match_key(F.lit(raw)), name)
        for raw, name in aliases.items()
    ]
    name = F.trim(F.coalesce(*alias_matches, "category_name"))
    return shop.categories.select(
        "category_id", "category_code", name.alias("category_name_clean")
    )


def get_categorized_products(shop: Shop) -> DataFrame:
    """Return products with a known category, adding its canonical name as ``category_name``."""
    category_names = categories_clean(shop).select(
        "category_id", F.col("category_name_clean").alias("category_name")
    )
    return shop.products.join(category_names, "category_id")


def order_items_enriched(shop: Shop) -> DataFrame:
    """Enrich order items with product details, category and gross profit (revenue minus cost).

    Items with an unknown product or category are dropped.
    """
    profit = F.col("line_total_gbp") - F.col("cost_gbp") * F.col("quantity")
    return shop.items.join(get_categorized_products(shop), "product_id").select(
        *ITEMS.columns,
        "product_name",
        "brand",
        "cost_gbp",
        "category_name",
        profit.alias("gross_profit_proxy_gbp"),
    )


def aggregate_sales_by_product(
    items: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate order items to one row per product, including any ``extra_aggregates``.

    Product reports aggregate before joining the catalogue to avoid skew: a best seller contributes
    one row to the join rather than a tenth of all order items.
    """
    return items.groupBy("product_id").agg(
        F.count("*").alias("sold_order_items"),
        F.sum("quantity").alias("units_sold"),
        F.sum("line_total_gbp").alias("revenue_gbp"),
        F.sum(F.when(F.isnotnull("quantity"), F.col("line_total_gbp"))).alias(
            "complete_revenue"
        ),
        F.sum(F.when(F.isnotnull("line_total_gbp"), F.col("quantity"))).alias(
            "complete_units"
        ),
        *extra_aggregates,
    )


def product_profit() -> Column:
    """Return a product's revenue minus cost over items with a non-null quantity and line total."""
    return F.col("complete_revenue") - F.col("cost_gbp") * F.col("complete_units")
