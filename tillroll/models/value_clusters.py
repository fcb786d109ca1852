"""Customer segmentation using k-means clustering rather than fixed quartiles."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import coalesce_zero
from tillroll.reports.rfm import AS_OF, aggregate_customer_activity
from tillroll.session import checkpoint, run_concurrently
from tillroll.sources.shop import Shop


def customer_value_clusters(
    shop: Shop, k: int = 4, as_of: date = AS_OF, starts: int = 3
) -> DataFrame:
    """Cluster customers with k-means on standardised recency, log frequency and log spend.

    Of ``starts`` initialisations, the lowest-cost model is used. Cluster 1 has the highest spend.
    """
    orders = shop.orders.dropna(subset=["customer_id", "order_date"])
    customers = checkpoint(
        aggregate_customer_activity(orders, "order_total_gbp", as_of)
        .withColumn("gross_gbp", coalesce_zero("monetary_gbp"))
        .drop("monetary_gbp")
    )
    features = [
        F.col("recency_days"),
        F.log("frequency"),
        F.log1p(F.greatest("gross_gbp", F.lit(0))),
    ]
    feature_stats = customers.agg(*map(_scaling_stats, features)).first()
    if not any(stats.varies for stats in feature_stats):
        return customers.withColumn("cluster_no", F.lit(1))

    standardised = [
        (feature - stats.mean) / stats.deviation if stats.varies else F.lit(0.0)
        for feature, stats in zip(features, feature_stats)
    ]
    training = customers.withColumn("features", array_to_vector(F.array(*standardised)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, tol=5e-3, maxIter=50).fit(training)

    models = run_concurrently(shop.spark, fit, range(starts)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training).select(
        *customers.columns, _relabel_clusters_by_spend(best_model).alias("cluster_no")
    )


def _scaling_stats(axis: Column) -> Column:
    return F.struct(
        F.avg(axis).alias("mean"),
        F.stddev_pop(axis).alias("deviation"),
        (F.min(axis) < F.max(axis)).alias("varies"),
    )


def _relabel_clusters_by_spend(model: KMeansModel) -> Column:
    """Renumber predicted clusters from 1 in descending order of centroid spend."""
    spends = [centroid[-1] for centroid in model.clusterCenters()]
    ranked = sorted(range(len(spends)), key=lambda cluster: -spends[cluster])
    return F.array_position(F.lit(ranked), F.col("prediction")).cast("int")
