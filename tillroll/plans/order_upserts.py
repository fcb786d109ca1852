"""Upsert a change feed of order versions into the orders table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.rows import get_latest_per_key, key_range_filter
from tillroll.schema import ORDERS
from tillroll.sinks.folders import Folder
from tillroll.sinks.keyed import KeyedTable

# Sort key for an order's versions; the highest value is the latest.
VERSION_COLUMNS = ("updated_at", "update_id")


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return each order's latest version, with the order columns and :data:`VERSION_COLUMNS`."""
    versions = updates.filter(F.isnotnull("order_id")).select(
        *ORDERS.columns, *VERSION_COLUMNS
    )
    return get_latest_per_key(versions, ["order_id"], VERSION_COLUMNS)


def initial_version() -> dict[str, Column]:
    """Return a stored order's :data:`VERSION_COLUMNS`: nulls that sort before any feed version."""
    return {
        "updated_at": F.lit(None).cast("timestamp_ntz"),
        "update_id": F.lit(None).cast("bigint"),
    }


class MergedOrders:
    """A copy of the stored orders into which change feed batches are merged.

    Each row tracks its version and is only replaced by a strictly newer one, so the result is the
    same regardless of how the feed is batched, ordered or replayed.
    """

    def __init__(self, folder: Folder, stored_orders: DataFrame):
        """Open the table in ``folder``. The first merge initialises it from ``stored_orders``."""
        self.table = KeyedTable(folder / "orders", ["order_id"])
        self.quarantine = KeyedTable(folder / "quarantine", ["update_id"])
        self._stored = stored_orders.withColumns(
            {**initial_version(), "merge_action": F.lit("kept")}
        )

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of updates, quarantining records with a null order ID.

        The first merge writes the full table, sorted by ID. Later merges read only the files that
        overlap the batch's key range and write only the changed orders.
        """
        self.quarantine.upsert(batch.filter(F.isnull("order_id")).distinct())
        if self.table.exists():
            self.table.upsert(
                _get_upsert_rows(
                    self.table.read(key_range_filter(batch, "order_id")), batch
                )
            )
        else:
            batch_order_ids = batch.select("order_id").distinct()
            unchanged_orders = self._stored.join(
                batch_order_ids, "order_id", "left_anti"
            )
            self.table.replace(
                unchanged_orders.unionByName(_get_upsert_rows(self._stored, batch))
            )

    def read(self) -> DataFrame:
        """Return the current orders with their last update ID and merge action."""
        last_update_id = F.col("update_id").alias("last_update_id")
        return self.table.read().select(*ORDERS.columns, last_update_id, "merge_action")


def _get_upsert_rows(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the batch's latest version of each order that is missing or outdated in ``orders``."""
    version = F.struct(*VERSION_COLUMNS)
    current_versions = orders.select(
        "order_id",
        version.alias("current"),
        F.col("merge_action").alias("earlier_action"),
    )
    in_initial_snapshot = F.col("earlier_action") != "inserted"
    return (
        get_latest_versions(batch)
        .join(current_versions, "order_id", "left")
        .filter(F.isnull("current") | (version > F.col("current")))
        .withColumn(
            "merge_action", F.when(in_initial_snapshot, "updated").otherwise("inserted")
        )
        .drop("current", "earlier_action")
    )
