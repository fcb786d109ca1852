"""Tests against a six-order dataset with hand-calculated expected results.

The SQL definitions and the jobs could share a logic error; these values are an independent check.
"""

from __future__ import annotations

import pytest

from tests.support import make_df, make_shop, collect_simplified_rows, make_records
from tillroll.cleaning import catalogue
from tillroll.cleaning.customers import customers_dedup, with_merged_accounts
from tillroll.cleaning.orders import orders_clean
from tillroll.quality import integrity, profile
from tillroll.reports import (
    anomalies,
    cohorts,
    customers,
    fulfilment,
    kpis,
    products,
    rfm,
    sales,
)

# All test data is synthetic, including the email addresses.
TABLES = {
    "marketing_channels": make_records(
        "channel_id channel_name", (1, "Search"), (2, "Email")
    ),
    "categories": make_records(
        "category_id category_name category_name_raw",
        (1, "Home & Kitchen", "HOME and kitchen"),
        (2, "Fashion", " FASHION"),
    ),
    "products": make_records(
        "product_id product_name category_id cost_gbp",
        (1, "Pan", 1, 20),
        (2, "Hat", 2, 5),
        (3, "Misc", None, 1),
    ),
    "customers": make_records(
        "customer_id email signup_date is_duplicate_seed acquisition_channel_id",
        (1, "a@x.test", "2024-01-05", 0, 1),
        (2, " A@X.TEST ", "2024-01-01", 1, 2),
        (3, "b@x.test", "2024-01-02", 0, 1),
        (4, None, "2024-01-03", 0, None),
        (5, None, "2024-01-04", 0, 2),
        (6, "", "2024-01-06", 0, 2),
    ),
    "shop_orders": make_records(
        "order_id customer_id order_date order_status channel_id ship_region order_total_gbp",
        (10, 1, "2024-01-10", "Delivered", 1, "North", 100),
        (11, 1, "2024-02-09", "Delivered", 1, " North", 50),
        (12, 2, "2024-02-15", "Delivered", 2, "north", 80),
        (13, 3, "2024-04-01", "Cancelled", 2, "South", 30),
        (14, 3, "2024-04-01", "Delivered", 2, "South", 30),
        (15, 5, "2024-04-20", "Delivered", None, None, 20),
    ),
    "order_items": make_records(
        "order_item_id order_id product_id quantity unit_price_gbp discount_gbp line_total_gbp",
        (100, 10, 1, 2, 50, 0, 100),
        (101, 11, 2, 5, 10, 0, 50),
        (102, 12, 1, 2, 50, 20, 80),
        (103, 13, 3, 1, 30, 35, -5),
    ),
    "payments": make_records(
        "payment_id order_id payment_status amount_paid_gbp refund_amount_gbp",
        (1, 10, "Paid", 100, 0),
        (2, 11, "Refunded", 50, 60),
        (3, 12, "Failed", 80, 0),
        (4, 13, "Paid", 30, 0),
        (5, 14, "Paid", 30, None),
    ),
    "shipments": make_records(
        "shipment_id order_id shipped_date delivered_date",
        (1, 10, "2024-01-11", "2024-01-13"),
        (2, 11, "2024-02-07", "2024-02-12"),
        (3, 12, "2024-02-20", "2024-02-19"),
        (4, 14, None, None),
    ),
    "order_returns": make_records(
        "return_id order_id order_item_id return_reason refund_gbp",
        (1, 11, 101, "Damaged", 30),
        (2, 11, 101, "Damaged", 30),
        (3, 10, 100, "Late", 10),
    ),
    "reviews": make_records(
        "review_id order_id rating", (1, 10, 5), (2, 11, 4), (3, 12, 2), (4, 14, 1)
    ),
}

# Full expected results, compared in order.
EXPECTED_RESULTS = {
    integrity.stored_key_violations: [],
    integrity.foreign_key_violations: [],
    profile.duplicate_emails: [(None, 2), ("a@x.test", 2)],
    profile.missing_customer_fields: [(6, 3)],
    profile.missing_payment_method: [(5,)],
    profile.missing_review_text: [(4,)],
    sales.orders_by_status: [("Delivered", 5), ("Cancelled", 1)],
    sales.revenue_by_month: [
        ("2024-01", 1, 100),
        ("2024-02", 2, 130),
        ("2024-04", 3, 80),
    ],
    sales.aov_by_region: [("North", 90), (" North", 50), ("South", 30), (None, 20)],
    sales.above_average_orders: [(10, 1, 100), (12, 2, 80)],
    sales.mom_growth: [
        ("2024-01", 100, None),
        ("2024-02", -10, -110),
        ("2024-04", 80, -900),
    ],
    sales.channel_efficiency: [
        ("Search", 2, 1, 150, 90, 75),
        ("Email", 3, 2, 140, 60, 46.67),
    ],
    kpis.monthly_kpis: [
        ("2024-01", 1, 1, 100, 100, 100),
        ("2024-02", 2, 2, 130, -10, 65),
        ("2024-04", 3, 2, 80, 80, 26.67),
    ],
    kpis.executive_kpis: [(6, 4, 310, 170, 51.67, 0.3333)],
    kpis.headline_kpis: [(310, 170, 6, 4, 51.67, 50)],
    products.category_performance: [
        ("Home & Kitchen", 180, 4, 100),
        ("Fashion", 50, 5, 25),
    ],
    products.return_rate_by_category: [
        ("Fashion", 2, 1, 2),
        ("Home & Kitchen", 1, 2, 0.5),
    ],
    products.top_products_by_share: [
        (1, "Pan", 180, 78.26, 1),
        (2, "Hat", 50, 21.74, 2),
    ],
    products.return_reasons: [("Damaged", 2, 60, 1), ("Late", 1, 10, 2)],
    customers.top_customers: [(1, None, 2, 90), (3, None, 2, 60)],
    customers.repeat_rate_by_channel: [("Search", 2, 1), (None, 1, 0), ("Email", 1, 0)],
    customers.purchase_cadence: [
        (1, 11, "2024-02-09", "2024-01-10", 30),
        (3, 14, "2024-04-01", "2024-04-01", 0),
    ],
    rfm.rfm_segments: [
        ("Champions", 1, 90, 90),
        ("Loyal", 1, 60, 60),
        ("At-Risk", 2, 10, 20),
    ],
    cohorts.cohort_retention: [
        ("2024-01-01", 0, 1),
        ("2024-01-01", 1, 1),
        ("2024-02-01", 0, 1),
        ("2024-04-01", 0, 2),
    ],
    fulfilment.shipping_kpis: [(1.33, 2, 0.25)],
    fulfilment.rating_by_ship_lag: [
        ("0-1 days", 2, 4.5),
        ("4-7 days", 1, 2),
        ("8+ days", 1, 1),
    ],
    anomalies.top_tile_orders: [],
    anomalies.duplicate_orders: [(3, "2024-04-01", 30, 2)],
}

# Expected first-column values, compared ignoring row order.
EXPECTED_IDS = {
    profile.category_name_mismatches: [1],
    profile.payment_exceptions: [11, 12],
    profile.shipping_sequence_exceptions: [2, 3],
    profile.discount_exceptions: [103],
    customers_dedup: [1, 3, 4, 6],
    anomalies.orders_above_percentile: [10],
    anomalies.manual_review_orders: [11, 12, 13],
}


@pytest.fixture(scope="module")
def shop(spark):
    return make_shop(spark, **TABLES)


def replace_table(shop, name, rows):
    return shop.replacing({name: make_df(shop.spark, name, rows)})


def collect_first_column(df):
    return [row[0] for row in collect_simplified_rows(df)]


@pytest.mark.parametrize("report", EXPECTED_RESULTS)
def test_report_returns_expected_rows(shop, report):
    assert collect_simplified_rows(report(shop)) == EXPECTED_RESULTS[report]


@pytest.mark.parametrize("report", EXPECTED_IDS)
def test_report_returns_expected_ids(shop, report):
    assert sorted(collect_first_column(report(shop))) == EXPECTED_IDS[report]


def test_orders_clean_returns_expected_rows(shop):
    columns = (
        "customer_id_clean",
        "payment_status",
        "net_revenue_gbp",
        "needs_review_flag",
    )
    assert collect_simplified_rows(
        orders_clean(shop).orderBy("order_id"), *columns
    ) == [
        (1, "Paid", 100, 0),
        (1, "Refunded", -10, 1),
        (2, "Failed", 0, 1),
        (3, "Paid", 30, 0),
        (3, "Paid", 30, 0),
        (5, "Unknown", 20, 0),
    ]


def test_enrichment_drops_items_without_a_category(shop):
    items = collect_simplified_rows(
        catalogue.order_items_enriched(shop), "order_item_id", "gross_profit_proxy_gbp"
    )
    assert sorted(items) == [(100, 60), (101, 25), (102, 40)]


def test_category_aliases_can_be_overridden(shop):
    names = collect_simplified_rows(
        catalogue.categories_clean(shop, {"Fáshion": "Clothes"}), "category_name_clean"
    )
    assert sorted(names) == [("Clothes",), ("Home & Kitchen",)]


def test_ties_are_broken_by_order_id(shop):
    assert collect_first_column(sales.top_orders(shop, n=4)) == [10, 12, 11, 13]
    assert collect_first_column(anomalies.top_tile_orders(shop, tiles=3)) == [10, 12]
    assert collect_first_column(anomalies.orders_above_percentile(shop, p=0.3)) == [
        10,
        12,
        11,
        13,
        14,
    ]


def test_account_merge_reassigns_orders_only_for_non_missing_emails(shop):
    merged = orders_clean(shop, merge_duplicates=True).orderBy("order_id")
    assert collect_first_column(merged.select("customer_id_clean")) == [
        1,
        1,
        1,
        3,
        3,
        5,
    ]
    assert collect_simplified_rows(
        customers.top_customers(with_merged_accounts(shop), n=1)
    ) == [(1, None, 3, 90)]


def test_rfm_segments_with_reward_recent(shop):
    assert collect_simplified_rows(rfm.rfm_segments(shop, reward_recent=True)) == [
        ("Loyal", 2, 55, 110),
        ("Champions", 1, 60, 60),
        ("At-Risk", 1, 0, 0),
    ]


def test_second_payment_fans_out_order_except_in_headline_kpis(shop):
    payments = TABLES["payments"]
    two_payment_shop = replace_table(
        shop, "payments", [*payments, {**payments[0], "payment_id": 6}]
    )
    assert collect_first_column(orders_clean(two_payment_shop)).count(10) == 4
    assert collect_simplified_rows(
        kpis.executive_kpis(two_payment_shop), "total_orders", "gross_revenue_gbp"
    ) == [(6, 610)]
    assert collect_simplified_rows(
        kpis.headline_kpis(two_payment_shop), "orders", "gross_revenue_gbp"
    ) == [(6, 310)]


def test_reports_handle_null_customer_id(shop):
    *other_orders, last_order = TABLES["shop_orders"]
    guest_order_shop = replace_table(
        shop, "shop_orders", [*other_orders, {**last_order, "customer_id": None}]
    )
    assert collect_simplified_rows(
        kpis.executive_kpis(guest_order_shop), "active_customers"
    ) == [(3,)]
    assert (
        sum(
            collect_first_column(rfm.rfm_segments(guest_order_shop).select("customers"))
        )
        == 4
    )
    assert collect_simplified_rows(cohorts.cohort_retention(guest_order_shop))[-1] == (
        "2024-04-01",
        0,
        1,
    )


def test_detects_primary_and_foreign_key_violations(shop):
    invalid_shop = replace_table(
        shop,
        "reviews",
        make_records("review_id order_id", (1, 99), (1, 99), (None, 10)),
    )
    assert set(
        collect_simplified_rows(integrity.stored_key_violations(invalid_shop))
    ) == {
        ("reviews", 1, 2),
        ("reviews", None, 1),
    }
    assert collect_simplified_rows(integrity.foreign_key_violations(invalid_shop)) == [
        ("reviews", "order_id", 99, 2)
    ]


def test_replacing_unknown_table_raises(shop):
    with pytest.raises(ValueError, match="orderz"):
        shop.replacing({"orderz": shop.orders})
