"""A container for the shop's ten tables, passed to every check and report."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import SHOP_TABLES, TABLES

Derived = TypeVar("Derived")


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(TABLES[table_name].ddl).parquet(
        table_path(data_dir, table_name)
    )


def _table_property(table_name: str) -> property:
    return property(
        lambda shop: shop.table(table_name), doc=f"The table ``{table_name}``."
    )


class Shop:
    """A snapshot of the shop's tables. Each table is loaded lazily on first access."""

    categories = _table_property("categories")
    channels = _table_property("marketing_channels")
    customers = _table_property("customers")
    products = _table_property("products")
    orders = _table_property("shop_orders")
    items = _table_property("order_items")
    payments = _table_property("payments")
    shipments = _table_property("shipments")
    returns = _table_property("order_returns")
    reviews = _table_property("reviews")

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._tables: dict[str, DataFrame] = {}
        self._derived: dict[Callable, Any] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Shop:
        """Create a shop from the tables stored at ``<data_dir>/<table>.parquet``."""
        return cls(spark, lambda name: read_table(spark, data_dir, name))

    @classmethod
    def from_frames(
        cls, spark: SparkSession, table_dfs: Mapping[str, DataFrame]
    ) -> Shop:
        """Create a shop from the given DataFrames. Omitted tables are empty."""
        empty_shop = cls(
            spark,
            lambda name: spark.createDataFrame([], SHOP_TABLES[name].ddl).limit(0),
        )
        return empty_shop.replacing(table_dfs)

    def replacing(self, overrides: Mapping[str, DataFrame]) -> Shop:
        """Return a copy of this shop with the given tables replaced."""
        if unknown_tables := sorted(overrides.keys() - SHOP_TABLES.keys()):
            raise ValueError(f"Not shop tables: {', '.join(unknown_tables)}")
        return Shop(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.table(name),
        )

    def table(self, name: str) -> DataFrame:
        """Return a table by name, loading it on first access."""
        if name not in self._tables:
            self._tables[name] = self._open_table(name)
        return self._tables[name]

    def tables(self) -> dict[str, DataFrame]:
        """Return all ten tables. Loading a table pins the file listing that this shop reads."""
        return {name: self.table(name) for name in SHOP_TABLES}

    def derived(self, build_fn: Callable[[Shop], Derived]) -> Derived:
        """Return ``build_fn(self)``, memoised so that all reports share the result."""
        if build_fn not in self._derived:
            self._derived[build_fn] = build_fn(self)
        return self._derived[build_fn]

    def with_derived(
        self, build_fn: Callable[[Shop], Derived], precomputed: Derived
    ) -> Shop:
        """Return a copy of this shop that uses ``precomputed`` as the result of ``build_fn``."""
        shop = Shop(self.spark, self.table)
        shop._derived = {**self._derived, build_fn: precomputed}
        return shop
