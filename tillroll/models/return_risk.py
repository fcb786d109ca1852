"""Return probability prediction for order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.functions.numbers import flag, coalesce_zero
from tillroll.models.fitting import fit_logistic_regression
from tillroll.operators.joins import join_lookup
from tillroll.session import checkpoint, checkpoint_measuring
from tillroll.sources.shop import Shop

# Nearly all returns arrive within this period. Labels for more recent lines are right-censored.
LABEL_MATURITY_WEEKS = 8
# Smoothing strength: the number of lines (per category) or expected returns (per product) at
# which the observed data has the same weight as the prior.
CATEGORY_PRIOR_LINES = 50
PRODUCT_PRIOR_RETURNS = 8


def return_risk_model(shop: Shop, cutoff: date = date(2025, 7, 1)) -> DataFrame:
    """Predict the return probability of each line ordered on or after the cutoff.

    A logistic regression uses the category return rate, catalogue rating, price and discount.
    Each product's odds are then scaled by the smoothed ratio of its observed returns to those
    predicted by the regression.
    """
    products = shop.products.select(
        "product_id", "category_id", "avg_rating_seed", "list_price_gbp"
    )
    return_count = coalesce_zero(F.sum("returned"))
    line_count = coalesce_zero(F.sum("weight"))
    history, metrics = checkpoint_measuring(
        _aggregate_return_history(shop, cutoff).join(products, "product_id", "left"),
        rate=(return_count + 0.5) / (line_count + 1),
    )
    smoothed_rate = (return_count + CATEGORY_PRIOR_LINES * metrics["rate"]) / (
        line_count + CATEGORY_PRIOR_LINES
    )
    category_rates = history.groupBy("category_id").agg(
        smoothed_rate.alias("category_rate")
    )
    features = _build_features(metrics["rate"])

    def with_features(rows: DataFrame) -> DataFrame:
        return join_lookup(rows, category_rates, ["category_id"], "left").withColumns(
            features
        )

    training = with_features(history).withColumn(
        "label", F.col("returned") / F.col("weight")
    )
    predict = fit_logistic_regression(training, list(features), default=metrics["rate"])
    expected_returns = F.sum(F.col("prediction") * F.col("weight"))
    effect = (return_count + PRODUCT_PRIOR_RETURNS) / (
        expected_returns + PRODUCT_PRIOR_RETURNS
    )
    product_effects = (
        predict(training).groupBy("product_id").agg(effect.alias("effect"))
    )
    catalogue = checkpoint(products.join(product_effects, "product_id", "full"))

    recent_lines = (
        _label_order_lines(shop, F.col("order_date") >= cutoff, shop.returns)
        .join(catalogue, "product_id", "left")
        .withColumn("weeks_open", F.lit(LABEL_MATURITY_WEEKS))
    )
    scaled = F.col("prediction") * F.coalesce("effect", F.lit(1.0))
    probability = (scaled / (scaled + 1 - F.col("prediction"))).alias("probability")
    return predict(with_features(recent_lines)).select(
        "order_item_id", "was_returned", probability
    )


def _aggregate_return_history(shop: Shop, cutoff: date) -> DataFrame:
    """Count the lines and returns known at the cutoff, grouped by product and feature values."""
    weeks = F.floor(F.datediff(F.lit(cutoff), "order_date") / 7)
    returns = shop.returns.filter(F.col("return_date") < cutoff)
    return (
        _label_order_lines(shop, F.col("order_date") < cutoff, returns)
        .withColumn("weeks_open", F.least(weeks, F.lit(LABEL_MATURITY_WEEKS)))
        .groupBy("product_id", "discount_share", "has_units", "weeks_open")
        .agg(F.count("*").alias("weight"), F.count_if("was_returned").alias("returned"))
    )


def _label_order_lines(
    shop: Shop, order_filter: Column, returns: DataFrame
) -> DataFrame:
    """Label each line of the filtered orders with whether it appears in ``returns``."""
    returned_items = returns.select(
        "order_item_id", F.lit(True).alias("named")
    ).distinct()
    share = coalesce_zero(F.try_divide("discount_gbp", rules.line_value())).cast(
        "double"
    )
    return (
        shop.items.join(
            shop.orders.filter(order_filter).select("order_id", "order_date"),
            "order_id",
        )
        .join(returned_items, "order_item_id", "left")
        .select(
            "order_item_id",
            "product_id",
            "order_date",
            F.round(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)), 1).alias(
                "discount_share"
            ),
            (1 - flag(F.col("quantity") <= 0)).alias("has_units"),
            F.isnotnull("named").alias("was_returned"),
        )
    )


def _build_features(overall_rate: float) -> dict[str, Column]:
    rate = F.coalesce("category_rate", F.lit(overall_rate))
    return {
        "category_log_odds": F.log(rate / (1 - rate)),
        "catalogue_rating": coalesce_zero("avg_rating_seed").cast("double"),
        "unrated": flag(F.isnull("avg_rating_seed")),
        "log_price": F.log1p(F.greatest("list_price_gbp", F.lit(0))),
        "discount_share": F.col("discount_share"),
        "has_units": F.col("has_units"),
        "still_open": F.exp(-F.col("weeks_open")),
    }
