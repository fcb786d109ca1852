"""Association rules and frequent itemset mining.

An itemset's support cannot exceed that of any subset (the Apriori property), so infrequent products
and itemsets are pruned before candidate generation without affecting the counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.baskets.contents import Baskets, get_basket_members, find_large_baskets
from tillroll.functions.numbers import coalesce_zero
from tillroll.operators.joins import join_lookup
from tillroll.operators.rows import union_all
from tillroll.session import checkpoint, release
from tillroll.sources.shop import Shop

_PAIR_COLUMNS = ["product_a", "product_b"]
_ITEMSET_COLUMNS = ("product_ids", "set_size", "orders")


def _filter_by_min_support(
    min_count: int, occurrences: DataFrame, columns: list[str]
) -> DataFrame:
    """Count rows by ``columns`` as ``orders``, keeping groups with at least ``min_count`` rows."""
    counts = occurrences.groupBy(*columns).agg(F.count("*").alias("orders"))
    return counts.filter(F.col("orders") >= min_count)


def products_bought_together(shop: Shop, min_orders: int = 3) -> DataFrame:
    """Return product pairs in at least ``min_orders`` baskets, with two-way confidence and lift.

    Among the large baskets, each product is excluded from pair generation in its ``min_orders - 1``
    largest. No frequent pair is lost, since neither product is excluded from the smallest basket
    they share. Excluded baskets are then checked only for pairs that could reach the threshold.
    """
    members = checkpoint(get_basket_members(shop.items))
    basket_count = members.select("order_id").distinct().count()
    frequent_products = checkpoint(
        _filter_by_min_support(min_orders, members, ["product_id"])
    )
    eligible = members.join(frequent_products, "product_id", "left_semi")

    large_basket_members = checkpoint(
        join_lookup(eligible, find_large_baskets(eligible), ["order_id"])
    )
    size_desc_window = Window.partitionBy("product_id").orderBy(
        F.desc("size"), "order_id"
    )
    ranked = large_basket_members.withColumn(
        "rank", F.row_number().over(size_desc_window)
    )
    excluded = ranked.filter(F.col("rank") < min_orders)
    baskets = Baskets(eligible.join(excluded, ["order_id", "product_id"], "left_anti"))

    excluded_orders = excluded.groupBy("product_id").agg(
        F.collect_list("order_id").alias("spared")
    )
    products = frequent_products.join(excluded_orders, "product_id", "left")
    products = products.withColumn("spared", F.coalesce("spared", F.array()))
    pairs = baskets.pairs().groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("listed"))
    for side in "ab":
        product_lookup = products.toDF(
            f"product_{side}", f"orders_{side}", f"spared_{side}"
        )
        pairs = join_lookup(pairs, product_lookup, [f"product_{side}"])
    pairs = pairs.withColumn("unlisted", F.array_union("spared_a", "spared_b"))
    candidates = checkpoint(
        pairs.filter(F.col("listed") + F.size("unlisted") >= min_orders)
    )
    baskets.release()
    release(members, frequent_products)

    orders_both = F.col("orders_both")
    orders_a = F.col("orders_a")
    orders_b = F.col("orders_b")
    return (
        candidates.join(
            _count_shared_unlisted_orders(candidates, large_basket_members),
            _PAIR_COLUMNS,
            "left",
        )
        .withColumn("orders_both", F.col("listed") + coalesce_zero("shared"))
        .filter(orders_both >= min_orders)
        .select(
            *_PAIR_COLUMNS,
            orders_both,
            orders_a,
            orders_b,
            (orders_both / orders_a).alias("confidence_a_to_b"),
            (orders_both / orders_b).alias("confidence_b_to_a"),
            (
                orders_both.cast("double")
                * basket_count
                / (orders_a.cast("double") * orders_b)
            ).alias("lift"),
        )
    )


def _count_shared_unlisted_orders(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Count each pair's ``unlisted`` orders that contain both products, as ``shared``."""
    pair_orders = pairs.select(*_PAIR_COLUMNS, F.explode("unlisted").alias("order_id"))
    for product_column in _PAIR_COLUMNS:
        product_orders = members.withColumnRenamed("product_id", product_column)
        pair_orders = pair_orders.join(
            product_orders, ["order_id", product_column], "left_semi"
        )
    return pair_orders.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("shared"))


def frequent_baskets(
    shop: Shop, max_size: int = 4, min_orders: int = 5, one_order_in: int = 5_000
) -> DataFrame:
    """Return all frequent itemsets of 2 to ``max_size`` products.

    An itemset is frequent if it occurs in at least ``min_orders`` baskets and has support of at
    least ``1 / one_order_in``. This caps the number of frequent products at ``one_order_in`` times
    the mean basket size, regardless of data volume.

    Pairs are counted directly from the baskets. Later iterations keep one row per order and
    frequent itemset, and self-join rows that differ only in their last product to generate larger
    candidates. Products are ordered by ascending frequency so that few itemsets share a prefix.
    """
    members = checkpoint(get_basket_members(shop.items))
    basket_count = members.select("order_id").distinct().count()
    min_count = max(min_orders, math.ceil(basket_count / one_order_in))
    frequent_products = checkpoint(
        _filter_by_min_support(min_count, members, ["product_id"])
    )

    baskets = Baskets(members.join(frequent_products, "product_id", "left_semi"))
    pairs = checkpoint(
        _order_pair_by_frequency(
            _filter_by_min_support(min_count, baskets.pairs(), _PAIR_COLUMNS),
            frequent_products,
        )
    )
    baskets.release()
    paired_products = pairs.select(
        F.explode(F.array(*_PAIR_COLUMNS)).alias("product_id")
    ).distinct()
    baskets = Baskets(
        join_lookup(members, paired_products, ["product_id"], "left_semi")
    )

    def format_itemsets(itemsets: DataFrame, columns: list[str]) -> DataFrame:
        ids = F.concat_ws(",", F.sort_array(F.array(*columns)).cast("array<string>"))
        return itemsets.select(ids, F.lit(len(columns)), "orders").toDF(
            *_ITEMSET_COLUMNS
        )

    columns, results = ["product_1", "product_2"], [
        format_itemsets(pairs, _PAIR_COLUMNS)
    ]
    occurrences = baskets.pairs().join(pairs, _PAIR_COLUMNS)
    to_release = [members, frequent_products]
    for size in range(3, max_size + 1):
        order_itemsets = checkpoint(
            occurrences.select("order_id", *columns, "last_orders")
        )
        release(*to_release)
        candidates = _extend_itemsets(order_itemsets, columns, f"product_{size}")
        to_release = [order_itemsets]
        columns = [*columns, f"product_{size}"]
        itemsets = checkpoint(_filter_by_min_support(min_count, candidates, columns))
        occurrences = candidates.join(itemsets, columns, "left_semi")
        results.append(format_itemsets(itemsets, columns))
    release(*to_release)
    baskets.release()
    return union_all(results).withColumn("support", F.col("orders") / basket_count)


def _frequency_sort_key(count_column: str, product_column: str) -> Column:
    return F.struct(
        F.col(count_column).alias("orders"), F.col(product_column).alias("product")
    )


def _order_pair_by_frequency(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_1`` (less frequent), ``product_2`` and the latter's count, ``last_orders``."""
    for side in "ab":
        product_lookup = products.toDF(f"product_{side}", f"orders_{side}")
        pairs = join_lookup(pairs, product_lookup, [f"product_{side}"])
    key_a = _frequency_sort_key("orders_a", "product_a")
    key_b = _frequency_sort_key("orders_b", "product_b")
    return pairs.select(
        *_PAIR_COLUMNS,
        "orders",
        F.least(key_a, key_b)["product"].alias("product_1"),
        F.greatest(key_a, key_b)["product"].alias("product_2"),
        F.greatest(key_a, key_b)["orders"].alias("last_orders"),
    )


def _extend_itemsets(
    order_itemsets: DataFrame, columns: list[str], new_column: str
) -> DataFrame:
    """Build candidates by self-joining each order's itemsets on all but the last of ``columns``."""
    *prefix_columns, last_column = columns
    extensions = order_itemsets.withColumnRenamed(last_column, new_column)
    return (
        order_itemsets.withColumnRenamed("last_orders", "earlier_orders")
        .join(extensions, ["order_id", *prefix_columns])
        .filter(
            _frequency_sort_key("earlier_orders", last_column)
            < _frequency_sort_key("last_orders", new_column)
        )
    )
