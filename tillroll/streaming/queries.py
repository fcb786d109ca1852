"""Entry points for the streaming jobs. Each processes the files available in ``data_dir``.

When rerun with the same ``output_dir``, a job reads only new files. Set ``every`` to a trigger
interval, such as ``"1 minute"``, to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.streaming import duplicates, ingest, payments, revenue, shipping
from tillroll.streaming.job import StreamJob


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stage or quarantine incoming CSV lines and return per-file ingestion counts."""
    return ingest.ingest_csv_lines(StreamJob(spark, data_dir, output_dir, every))


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain monthly order counts and revenue as order updates arrive."""
    return revenue.monthly_revenue(StreamJob(spark, data_dir, output_dir, every))


def stream_payment_exceptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit alerts for inconsistent payments as they arrive."""
    return payments.payment_alerts(StreamJob(spark, data_dir, output_dir, every))


def stream_shipping_exceptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit alerts for inconsistent dates and late dispatches as orders and shipments arrive."""
    return shipping.shipping_alerts(StreamJob(spark, data_dir, output_dir, every))


def stream_payment_failure_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each payment method's failure rate over sliding 24-hour windows."""
    return payments.payment_failure_rates(StreamJob(spark, data_dir, output_dir, every))


def stream_duplicate_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain groups of likely duplicate orders as orders arrive."""
    return duplicates.duplicate_orders(StreamJob(spark, data_dir, output_dir, every))


def stream_customers_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate customers by email as sign-ups arrive."""
    return duplicates.surviving_customers(StreamJob(spark, data_dir, output_dir, every))
