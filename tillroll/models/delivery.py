"""Delivery time prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import match_key
from tillroll.models.fitting import fit_ridge_on_terms
from tillroll.sources.shop import Shop


def delivery_time_model(shop: Shop, cutoff: date = date(2025, 7, 1)) -> DataFrame:
    """Predict days from order to delivery for each shipment ordered on or after the cutoff.

    The model is additive in carrier, service, region, weekday and month. Shipments with identical
    features are aggregated before fitting, so the training set does not grow with order volume.
    """
    delivery_days = F.datediff("delivered_date", "order_date")
    features = {
        "carrier": match_key("carrier"),
        "service": match_key("delivery_service"),
        "region": match_key("ship_region"),
        "weekday": F.dayofweek("order_date"),
        "month": F.month("order_date"),
    }
    effects = [*([name] for name in features), ["carrier", "service"]]
    terms = F.array(
        *(F.concat_ws("|", F.lit("+".join(names)), *names) for names in effects)
    )
    shipments = shop.shipments.join(shop.orders, "order_id").withColumns(
        {**features, "actual_days": F.when(delivery_days >= 0, delivery_days)}
    )

    training = (
        shipments.filter(
            (F.col("delivered_date") < cutoff) & F.isnotnull("actual_days")
        )
        .groupBy(*features)
        .agg(F.avg("actual_days").alias("label"), F.count("*").alias("weight"))
        .withColumn("terms", terms)
    )
    predict = fit_ridge_on_terms(training, default=0.0, penalty=0.05)
    return predict(
        shipments.filter(F.col("order_date") >= cutoff).withColumn("terms", terms)
    ).select(
        "shipment_id",
        "actual_days",
        F.greatest("prediction", F.lit(0.0)).alias("predicted_days"),
    )
