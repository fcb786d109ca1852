"""Cluster customer accounts that are transitively linked by shared match keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import match_key
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_lookup, with_group_size
from tillroll.session import checkpoint
from tillroll.sources.shop import Shop

# Two accounts are linked if they match on all columns of any one of these keys.
MATCH_KEYS = (("email",), ("first_name", "last_name", "city"))


def customer_identity_clusters(shop: Shop) -> DataFrame:
    """Return each account's cluster ID (the cluster's lowest customer ID) and cluster size.

    Keys with missing values are ignored. Accounts sharing a key are each linked to the lowest ID
    among them, so the edge count stays linear even if a million share a placeholder email.
    """
    keys = F.array(*(F.array(*map(match_key, columns)) for columns in MATCH_KEYS))
    account_keys = shop.customers.select(
        "customer_id", F.explode(keys).alias("detail")
    ).filter(F.forall("detail", lambda part: part != ""))
    shared_keys = (
        account_keys.groupBy("detail")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = checkpoint(
        join_lookup(account_keys, shared_keys, ["detail"]).select(
            "customer_id", "first_holder"
        )
    )

    non_roots = connected_components(edges).toDF("customer_id", "cluster_id")
    roots = non_roots.select(
        F.col("cluster_id").alias("customer_id"), "cluster_id"
    ).distinct()
    clusters = with_group_size(
        non_roots.union(roots), "cluster_id", "cluster_size", "customer_id"
    )
    return shop.customers.join(clusters, "customer_id", "left").select(
        "customer_id",
        F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
