"""Detect duplicate orders and accounts using the same aggregations as the batch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.cleaning.customers import survivors
from tillroll.functions.rules import DUPLICATE_ORDER_KEY
from tillroll.functions.text import normalised
from tillroll.reports.anomalies import find_duplicate_groups
from tillroll.streaming.job import StreamJob


def duplicate_orders(job: StreamJob) -> DataFrame:
    """Maintain groups of likely duplicate orders, however far apart the duplicates arrive."""
    duplicate_groups_df = find_duplicate_groups(job.stream("shop_orders"))
    return job.upsert_into("duplicate_orders", duplicate_groups_df, DUPLICATE_ORDER_KEY)


def surviving_customers(job: StreamJob) -> DataFrame:
    """Deduplicate accounts by email. A later, higher-ranked account replaces the survivor."""
    accounts_df = job.stream("customers").withColumn("email_norm", normalised("email"))
    survivors_df = job.upsert_into(
        "survivors", survivors(accounts_df, "email_norm"), ["email_key"]
    )
    return survivors_df.select("customer_id", "email_norm", "signup_date", "accounts")
