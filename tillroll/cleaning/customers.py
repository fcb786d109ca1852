"""Customer account deduplication by email.

Email matching ignores leading and trailing spaces, case and accents. The *survivor* for each email
is the account with the lowest duplicate flag, then the earliest sign-up date, then the lowest id,
with nulls sorted first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import is_missing, match_key, normalised
from tillroll.operators.joins import join_lookup
from tillroll.schema import CUSTOMERS, ORDERS
from tillroll.sources.shop import Shop

_SURVIVOR_SORT_COLUMNS = ("is_duplicate_seed", "signup_date", "customer_id")


def survivors(customers: DataFrame, *columns: str) -> DataFrame:
    """Return the survivor's sort columns, ``columns`` and the ``accounts`` count per ``email_key``.

    Null emails form one group and blank emails another. Using an aggregation supports streaming
    input and lets each task reduce a heavily duplicated email to one row before the shuffle.
    """
    account = F.struct(
        *_SURVIVOR_SORT_COLUMNS,
        *(name for name in columns if name not in _SURVIVOR_SORT_COLUMNS),
    )
    return (
        customers.groupBy(match_key("email").alias("email_key"))
        .agg(F.count("*").alias("accounts"), F.min(account).alias("survivor"))
        .select("email_key", "accounts", "survivor.*")
    )


def customers_dedup(shop: Shop) -> DataFrame:
    """Deduplicate customers by email, adding the normalised email and a row number (always 1)."""
    return survivors(shop.customers, *CUSTOMERS.columns).select(
        *CUSTOMERS.columns,
        normalised("email").alias("email_norm"),
        F.lit(1).alias("rn"),
    )


def account_mapping(shop: Shop) -> DataFrame:
    """Map each ``customer_id`` to its ``survivor_id``. Accounts with no email map to themselves."""
    duplicate_emails = (
        survivors(shop.customers.filter(~is_missing("email")))
        .filter(F.col("accounts") > 1)
        .select("email_key", F.col("customer_id").alias("survivor_id"))
    )
    accounts = shop.customers.select(
        "customer_id", match_key("email").alias("email_key")
    )
    return join_lookup(accounts, duplicate_emails, ["email_key"], "left").select(
        "customer_id", F.coalesce("survivor_id", "customer_id").alias("survivor_id")
    )


def with_merged_accounts(shop: Shop) -> Shop:
    """Return a shop with orders reassigned from duplicate accounts to their survivors.

    By default, reports attribute each order to the account that placed it. Pass them this shop to
    count deduplicated customers instead of accounts.
    """
    reassignments = account_mapping(shop).filter(
        F.col("survivor_id") != F.col("customer_id")
    )
    orders = shop.orders.join(reassignments, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("survivor_id", "customer_id")
    )
    return shop.replacing({ORDERS.name: orders.select(*ORDERS.columns)})
