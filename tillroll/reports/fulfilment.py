"""Reports on dispatch and delivery performance and the associated review ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.cleaning.order_totals import aggregate_shipments_by_order
from tillroll.functions import rules
from tillroll.functions.numbers import (
    AMOUNT_TYPE,
    RATE_TYPE,
    flag,
    mean,
    coalesce_zero,
    ratio,
    share,
    total,
)
from tillroll.functions.text import fold
from tillroll.operators.joins import join_lookup
from tillroll.operators.rows import union_all
from tillroll.operators.series import fill_calendar
from tillroll.sources.shop import Shop

# Inclusive upper bound in days per dispatch lag bucket. Longer and null lags go in the last bucket.
LAG_BUCKETS = {"0-1 days": 1, "2-3 days": 3, "4-7 days": 7, "8+ days": None}


def shipping_kpis(
    shop: Shop, late_after_days: int = rules.LATE_AFTER_DAYS
) -> DataFrame:
    """Compute mean days to dispatch, mean days in transit and the late dispatch rate.

    Negative lags are included in the means. Shipments with a null lag do not count as late.
    """
    return shop.shipments.join(shop.orders, "order_id").agg(
        mean(rules.dispatch_days()).alias("avg_days_to_ship"),
        mean(rules.transit_days()).alias("avg_days_in_transit"),
        share(rules.dispatched_late(late_after_days)).alias("late_dispatch_rate"),
    )


def join_shipments_to_reviews(shop: Shop, reviews: DataFrame) -> DataFrame:
    """Return shipments of reviewed orders with the order date and per-order review aggregates.

    Pre-aggregating ``reviews`` avoids a many-to-many join between reviews and shipments.
    """
    rating = F.col("rating").cast("bigint")
    review_totals = reviews.groupBy("order_id").agg(
        F.count("*").alias("reviews"),
        F.count(rating).alias("ratings"),
        F.sum(rating).alias("rating_sum"),
        F.sum(rating * rating).alias("rating_square_sum"),
    )
    reviewed_orders = review_totals.join(
        shop.orders.select("order_id", "order_date"), "order_id"
    )
    return join_lookup(shop.shipments, reviewed_orders, ["order_id"])


def rating_by_ship_lag(shop: Shop) -> DataFrame:
    """Compute review count and mean rating by dispatch lag. A review counts once per shipment."""
    upper_bounds = [days for days in LAG_BUCKETS.values() if days is not None]
    bucket_index = len(upper_bounds) - sum(
        flag(rules.dispatch_days() <= days) for days in upper_bounds
    )
    return (
        join_shipments_to_reviews(shop, shop.reviews)
        .groupBy(bucket_index.alias("bucket_no"))
        .agg(
            F.sum("reviews").alias("reviews"),
            ratio(F.sum("rating_sum"), F.sum("ratings"), AMOUNT_TYPE).alias(
                "avg_rating"
            ),
        )
        .orderBy("bucket_no")
        .select(
            F.get(F.lit(list(LAG_BUCKETS)), "bucket_no").alias("ship_lag_bucket"),
            "reviews",
            "avg_rating",
        )
    )


def carrier_scorecard(
    shop: Shop, late_after_days: int = rules.LATE_AFTER_DAYS
) -> DataFrame:
    """Compute late dispatch rate and exact median and p90 transit days per carrier and service.

    The percentiles are computed from a histogram of shipments by whole transit days.
    """
    group_columns = ["carrier", "delivery_service"]
    transit_days = F.when(rules.transit_days() >= 0, rules.transit_days())
    timed_shipments = F.when(F.isnotnull("transit"), F.col("parcels"))
    service_window = Window.partitionBy(*group_columns)
    histogram = (
        shop.shipments.join(shop.orders, "order_id")
        .groupBy(
            *(F.trim(name).alias(name) for name in group_columns),
            transit_days.alias("transit"),
        )
        .agg(
            F.count("*").alias("parcels"),
            F.count_if(rules.dispatched_late(late_after_days)).alias("late"),
        )
        .withColumns(
            {
                name: F.min(name).over(Window.partitionBy(fold(name)))
                for name in group_columns
            }
        )
        .withColumn(
            "timed_so_far",
            F.sum(timed_shipments).over(service_window.orderBy("transit")),
        )
        .withColumn("timed_in_all", F.sum(timed_shipments).over(service_window))
    )

    def transit_percentile(percent: int) -> Column:
        reaches_percentile = (
            F.col("timed_so_far") * 100 >= F.col("timed_in_all") * percent
        )
        return F.min(F.when(reaches_percentile, F.col("transit")))

    return histogram.groupBy(*group_columns).agg(
        F.sum("parcels").alias("shipments"),
        ratio(F.sum("late"), F.sum("parcels"), RATE_TYPE).alias("late_dispatch_rate"),
        coalesce_zero(F.sum(timed_shipments)).alias("timed_shipments"),
        transit_percentile(50).alias("median_transit_days"),
        transit_percentile(90).alias("p90_transit_days"),
    )


def dispatch_backlog_by_day(
    shop: Shop, late_after_days: int = rules.LATE_AFTER_DAYS
) -> DataFrame:
    """Compute the daily count, value and overdue count of uncancelled orders awaiting dispatch.

    Each order emits a delta when it enters or leaves the waiting and overdue states. The series
    is the running sum of those deltas, which avoids exploding an order into one row per day waited.
    """
    not_cancelled = ~rules.order_cancelled()
    daily_deltas = (
        shop.orders.filter(F.isnotnull("order_date"))
        .join(aggregate_shipments_by_order(shop), "order_id", "left")
        .groupBy("order_date", "first_shipped_date")
        .agg(
            F.count_if(not_cancelled).alias("orders"),
            F.sum(F.when(not_cancelled, F.col("order_total_gbp"))).alias("value"),
        )
        .select("orders", "value", F.inline(_backlog_events(late_after_days)))
        .filter(F.isnotnull("calendar_date"))
        .groupBy("calendar_date")
        .agg(
            F.count_if(F.col("waiting") == 1).alias("placements"),
            F.sum(F.col("waiting") * F.col("orders")).alias("waiting_orders"),
            total(F.col("waiting") * F.col("value")).alias("waiting_value_gbp"),
            F.sum(F.col("overdue") * F.col("orders")).alias("overdue_orders"),
        )
    )
    date_window = Window.orderBy("calendar_date")
    metric_columns = ("waiting_orders", "waiting_value_gbp", "overdue_orders")
    return (
        fill_calendar(daily_deltas, "calendar_date", until_last="placements")
        .select(
            "calendar_date",
            *(F.sum(name).over(date_window).alias(name) for name in metric_columns),
        )
        .orderBy("calendar_date")
    )


def _backlog_events(late_after_days: int) -> Column:
    """Build an order's waiting and overdue start/end events. End dates are null if unshipped."""
    order_date = F.col("order_date")
    shipped_date = F.col("first_shipped_date")
    due_date = order_date + late_after_days

    def build_event(event_date: Column, waiting: int = 0, overdue: int = 0) -> Column:
        return F.struct(
            event_date.alias("calendar_date"),
            F.lit(waiting).alias("waiting"),
            F.lit(overdue).alias("overdue"),
        )

    def get_end_date(start_date: Column) -> Column:
        return F.when(shipped_date.isNotNull(), F.greatest(shipped_date, start_date))

    return F.array(
        build_event(order_date, waiting=1),
        build_event(get_end_date(order_date), waiting=-1),
        build_event(due_date, overdue=1),
        build_event(get_end_date(due_date), overdue=-1),
    )


def order_funnel_by_channel(shop: Shop) -> DataFrame:
    """Count orders placed, paid, shipped, delivered, reviewed and returned per channel."""
    step_records = {
        "paid": shop.payments.filter(rules.payment_charged()),
        "shipped": shop.shipments.filter(F.isnotnull("shipped_date")),
        "delivered": shop.shipments.filter(F.isnotnull("delivered_date")),
        "reviewed": shop.reviews,
        "returned": shop.returns,
    }
    step_bits = {step: 1 << i for i, step in enumerate(step_records)}
    order_steps = (
        union_all(
            step_records[step].select("order_id", F.lit(bit).alias("steps"))
            for step, bit in step_bits.items()
        )
        .groupBy("order_id")
        .agg(F.bit_or("steps").alias("steps"))
    )

    def count_completed(*steps: str) -> Column:
        mask = sum(step_bits[step] for step in steps)
        return F.count_if(F.col("steps").bitwiseAND(mask) == mask).alias(steps[-1])

    delivery_steps = ("paid", "shipped", "delivered")
    funnel = (
        shop.orders.join(order_steps, "order_id", "left")
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("placed"),
            count_completed("paid"),
            count_completed("paid", "shipped"),
            count_completed(*delivery_steps),
            count_completed(*delivery_steps, "reviewed"),
            count_completed(*delivery_steps, "returned"),
        )
    )
    return funnel.join(shop.channels, "channel_id", "left").select(
        "channel_id",
        "channel_name",
        "placed",
        *step_records,
        ratio("delivered", "placed", RATE_TYPE).alias("delivery_rate"),
    )
