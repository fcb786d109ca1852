"""Join the order and shipment streams to emit alerts on shipping dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.operators.rows import key_range_filter
from tillroll.session import cached
from tillroll.sinks.keyed import DELETED_COLUMN, KeyedTable
from tillroll.streaming.job import StreamJob

_ORDER_COLUMNS = ("order_id", "order_date")
_SHIPMENT_COLUMNS = ("shipment_id", "order_id", "shipped_date", "delivered_date")


def shipping_alerts(job: StreamJob) -> DataFrame:
    """Append alerts for inconsistent dates and late dispatches once a shipment matches its order.

    Either side may arrive first, with unbounded delay. A stream-stream join would therefore keep
    every shipment in state indefinitely and process all shipments of an order in one task.
    Instead, each micro-batch uses a batch join, which Spark can split across tasks, against the
    order dates seen so far. Only unmatched shipments are buffered.
    """
    orders_df = job.stream("shop_orders").select(*_ORDER_COLUMNS)
    shipments_df = (
        job.stream("shipments")
        .select(*_SHIPMENT_COLUMNS)
        .dropna(subset=["order_id", "shipped_date"])
    )
    events_df = orders_df.unionByName(shipments_df, allowMissingColumns=True)
    order_dates_table = KeyedTable(job.output / "order_dates", ["order_id"])
    pending_table = KeyedTable(job.output / "waiting_parcels", ["shipment_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # `pending_table` is written last, so a replayed batch sees the same pending shipments.
        if pending_table.has_batch(batch_id):
            return
        is_order = F.isnull("shipment_id")
        new_orders_df = batch_df.filter(is_order).select(*_ORDER_COLUMNS)
        new_shipments_df = batch_df.filter(~is_order).select(*_SHIPMENT_COLUMNS)
        order_dates_table.upsert(new_orders_df)
        known_orders_df = order_dates_table.read(
            key_range_filter(new_shipments_df, "order_id")
        )

        joined_df = _join_orders(new_shipments_df, known_orders_df, "left").withColumn(
            "waited", F.lit(False)
        )
        if pending_table.exists():
            newly_matched_df = _join_orders(
                pending_table.read(), new_orders_df, "inner"
            )
            joined_df = joined_df.unionByName(
                newly_matched_df.withColumn("waited", F.lit(True))
            )
        with cached(joined_df):
            job.append_batch(
                "shipping_alerts",
                _build_shipping_alerts(joined_df.filter("matched")),
                batch_id,
            )
            changes_df = joined_df.filter(F.col("waited") | ~F.col("matched"))
            pending_table.upsert(
                changes_df.select(
                    *_SHIPMENT_COLUMNS, F.col("matched").alias(DELETED_COLUMN)
                ),
                batch_id,
            )

    job.for_each_batch(events_df, process_batch)
    return job.appended("shipping_alerts", _build_shipping_alerts(events_df).schema)


def _join_orders(shipments_df: DataFrame, orders_df: DataFrame, how: str) -> DataFrame:
    flagged_orders_df = orders_df.withColumn("matched", F.lit(True))
    return shipments_df.join(flagged_orders_df, "order_id", how).fillna(
        {"matched": False}
    )


def _build_shipping_alerts(matched_df: DataFrame) -> DataFrame:
    alert = rules.explode_matching_conditions(
        shipped_before_order=rules.shipped_before_order(),
        delivered_before_shipped=rules.delivered_before_shipped(),
        late_dispatch=rules.dispatched_late(),
    )
    date_columns = ("order_date", "shipped_date", "delivered_date")
    return matched_df.select(
        "shipment_id", alert.alias("alert"), "order_id", *date_columns
    )
