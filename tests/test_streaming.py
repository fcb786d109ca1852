"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import os
import random
from concurrent.futures import ThreadPoolExecutor
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_parquet_file,
    assert_matches_definition,
    collect_simplified_rows,
    make_records,
    watch_writes,
)
from tillroll.schema import SHOP_TABLES
from tillroll.streaming import duplicates, ingest, payments, revenue, shipping
from tillroll.streaming.job import StreamJob

TABLES = generate_edge_case_tables(seed=3)

# Maps each stream to its job function and streaming source tables.
STREAMS = {
    "stream_csv_ingest": (ingest.ingest_csv_lines, ["csv_lines"]),
    "stream_monthly_revenue": (revenue.monthly_revenue, ["order_updates"]),
    "stream_payment_exceptions": (payments.payment_alerts, ["payments"]),
    "stream_shipping_exceptions": (
        shipping.shipping_alerts,
        ["shipments", "shop_orders"],
    ),
    "stream_payment_failure_rate": (payments.payment_failure_rates, ["payments"]),
    "stream_duplicate_orders": (duplicates.duplicate_orders, ["shop_orders"]),
    "stream_customers_dedup": (duplicates.surviving_customers, ["customers"]),
}


class StreamSource:
    """A file source that delivers each streamed table in three randomly ordered parts."""

    def __init__(self, spark, base_dir, name):
        self.name, self.data = name, base_dir / "data"
        self.job = StreamJob(
            spark, str(self.data), str(base_dir / "output"), files_per_batch=1
        )
        self.start, streamed_tables = STREAMS[name]
        self.rows = {
            t: random.Random(0).sample(TABLES[t], len(TABLES[t]))
            for t in streamed_tables
        }
        for table in TABLES.keys() - streamed_tables:
            add_parquet_file(self.data, table, TABLES[table])

    def deliver(self, *part_indices):
        for part_index in part_indices:
            for table, rows in self.rows.items():
                add_parquet_file(self.data, table, rows[part_index::3])

    def run_and_check(self):
        return assert_matches_definition(
            self.start(self.job), self.name, str(self.data)
        )


@pytest.mark.parametrize("name", STREAMS)
def test_result_matches_batch_after_each_incremental_run(spark, tmp_path, name):
    source = StreamSource(spark, tmp_path, name)
    source.deliver(0)
    source.run_and_check()
    source.deliver(1, 2)
    source.run_and_check()


@pytest.mark.parametrize(
    "name, last_write",
    [
        ("stream_monthly_revenue", "monthly_revenue/version-00000003"),
        ("stream_monthly_revenue", "changed_orders/version-00000002"),
        ("stream_shipping_exceptions", "shipping_alerts/batch=1"),
        ("stream_duplicate_orders", "duplicate_orders/version-00000002"),
    ],
)
def test_batch_replay_after_post_write_failure_is_idempotent(
    spark, tmp_path, name, last_write
):
    source = StreamSource(spark, tmp_path, name)
    source.deliver(0, 1, 2)
    with watch_writes(stop_after=last_write), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        source.start(source.job)
    source.run_and_check()


def test_restarted_ingest_stages_or_quarantines_each_line_exactly_once(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "stream_csv_ingest")
    source.deliver(0, 1)
    with watch_writes(stop_before="payments/batch=1"), pytest.raises(
        StreamingQueryException
    ):
        source.start(source.job)
    ingest_summary = source.run_and_check()

    for name, table in SHOP_TABLES.items():
        staged_df = spark.read.parquet(f"{source.job.output.path}/staging/{name}")
        assert staged_df.columns == [*table.columns, "batch"]
        assert staged_df.count() == sum(
            row[3] for row in ingest_summary if row[0] == name
        )
    quarantine_df = spark.read.parquet(f"{source.job.output.path}/quarantine")
    assert quarantine_df.count() == sum(sum(row[4:]) for row in ingest_summary)


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "stream_payment_exceptions")
    source.deliver(0)
    source.run_and_check()
    source.deliver(1)
    for file in (source.data / "payments.parquet").iterdir():
        os.utime(file, (1e9, 1e9))
    source.run_and_check()


def test_job_with_trigger_interval_processes_new_files(spark, tmp_path):
    data_dir = tmp_path / "data"
    add_parquet_file(
        data_dir, "shop_orders", make_records("order_id customer_id", (1, 7))
    )
    job = StreamJob(
        spark, str(data_dir), str(tmp_path / "output"), every="100 milliseconds"
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(duplicates.duplicate_orders, job)
        deadline = monotonic() + 60
        while not spark.streams.active and not future.done() and monotonic() < deadline:
            sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_parquet_file(
                data_dir, "shop_orders", make_records("order_id customer_id", (2, 7))
            )
            # The first call may return based on a file listing that started before the write.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_simplified_rows(future.result()) == [(7, None, None, 2, 1, 2)]
