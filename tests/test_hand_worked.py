"""Test queries on small inputs against results calculated by hand from the requirements.

These cases are independent of the SQL definitions, which could contain the same logic errors
as the implementation.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pytest

from tests.support import (
    Rows,
    to_multiset,
    collect_simplified_rows,
    make_records,
    write_shop,
)
from tillroll.catalog import QUERIES


@dataclass(frozen=True)
class Case:
    """Input tables and ``expected`` rows after filtering by ``where`` and selecting ``columns``."""

    tables: dict[str, Rows]
    expected: list[tuple]
    columns: str = "*"
    where: str = "true"


CASES: dict[str, Callable[[], Case]] = {}


def case(build: Callable[[], Case]) -> None:
    """Register a test case builder for the query with the same name."""
    CASES[build.__name__] = build


def jan(day: int) -> str:
    return f"2024-01-{day:02d}"


def export(*lines: tuple[str, str]) -> dict[str, Rows]:
    """Build ``csv_lines`` from synthetic lines, some of them deliberately malformed.

    A placeholder header is prepended as line 1, which queries must ignore.
    """
    numbered_lines = enumerate([("marketing_channels", "1,a,b"), *lines], 1)
    rows = ((i, table, "file.csv", i, text) for i, (table, text) in numbered_lines)
    return {
        "csv_lines": make_records(
            "line_id target_table file_name line_no line_text", *rows
        )
    }


ORDER_COLUMNS = "order_id customer_id order_date order_total_gbp"
PAYMENT_COLUMNS = "payment_id order_id payment_status amount_paid_gbp refund_amount_gbp"
SHIPMENT_COLUMNS = "shipment_id order_id shipped_date delivered_date"
ORDER_ITEM_COLUMNS = "order_item_id order_id product_id quantity line_total_gbp"

# Order 1 has two payments and one shipment, so it fans out to 2 x 2 x 1 cleaned rows.
PAYMENT_RETRY_TABLES = {
    "shop_orders": make_records(
        f"{ORDER_COLUMNS} order_status",
        (1, 7, jan(10), 100, "CANCELLED"),
        (2, 7, jan(11), 50, "Cancelled "),
        (3, 7, None, 20, None),
        (4, None, jan(10), None, None),
    ),
    "payments": make_records(
        PAYMENT_COLUMNS,
        (1, 1, "Failed", 0, None),
        (2, 1, "paíd", 100, 110),
        (3, 2, "Paid", 50, 0),
    ),
    "shipments": make_records(
        SHIPMENT_COLUMNS,
        (1, 1, jan(9), jan(9)),
        (2, 2, jan(13), jan(12)),
        (3, 99, None, None),
    ),
}

SHARED_EMAIL_TABLES = {
    "customers": make_records(
        "customer_id email is_duplicate_seed",
        (1, "Zoë@x", 1),
        (2, " zoe@x", 0),
        (3, " ", 0),
        (4, " ", 0),
    ),
    "shop_orders": make_records(
        ORDER_COLUMNS,
        (1, 1, jan(1), 10),
        (2, 2, jan(5), 30),
        (3, 3, None, 8),
        (4, 9, jan(5), 2),
    ),
    "payments": make_records(PAYMENT_COLUMNS, (1, 2, "Paid", 30, 4)),
}


@case
def primary_key_violations():
    lines = [
        "1,a,b",
        "01,a,b",
        '"1",a,' + "x" * 60,
        "1,too few",
        ",a,b",
        "x,a,b",
        "x,a,b",
        "2,a,b",
    ]
    tables = export(
        *(("marketing_channels", line) for line in lines), ("categories", "2,,,")
    )
    return Case(tables, [("marketing_channels", 1, 3), ("marketing_channels", None, 1)])


@case
def type_violations():
    lines = [
        "1,x,2024-02-30 00:00:00,,,1.234,",
        "2,x,,,,1.2,",
        "x,x",
        "3,4,2024-02-29 23:59:59,,,-0,",
    ]
    violation_counts = {"order_id": 2, "payment_date": 1, "amount_paid_gbp": 1}
    tables = export(
        *(("payments", line) for line in lines), ("categories", '1,"12345678,0",,')
    )
    return Case(tables, [("payments", *item) for item in violation_counts.items()])


@case
def order_quality_flags():
    flags = "refund_mismatch negative_ship_lag delivery_sequence cancelled_but_paid "
    expected = [
        (1, "Failed", 0, 1, 0, 0),
        (1, "paíd", 1, 1, 0, 1),
        (2, "Paid", 0, 0, 1, 0),
        (3, None, 0, 0, 0, 0),
        (4, None, 0, 0, 0, 0),
    ]
    return Case(
        PAYMENT_RETRY_TABLES,
        expected,
        "order_id payment_status " + flags.replace(" ", "_flag "),
    )


@case
def order_customer_sequence():
    expected = [(3, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, 6), (4, 1)]
    return Case(PAYMENT_RETRY_TABLES, expected, "order_id customer_order_sequence")


@case
def publish_clean_layer():
    # Net revenue per cleaned row: 0, 0, -10 and -10 for order 1; 50, 20 and null for orders 2-4.
    expected = [
        ("vw_categories_clean", 0, None),
        ("vw_customers_dedup", 2, None),
        ("vw_order_quality_flags", 5, 270),
        ("vw_orders_clean", 7, 50),
        ("vw_order_items_enriched", 0, None),
        ("vw_order_customer_sequence", 7, 50),
        ("vw_monthly_kpis", 2, 50),
    ]
    return Case(
        {**PAYMENT_RETRY_TABLES, "customers": SHARED_EMAIL_TABLES["customers"]},
        expected,
    )


@case
def revenue_overstatement():
    return Case(PAYMENT_RETRY_TABLES, [("2024-01", 3, 1, 300, -10), (None, 1, 0, 0, 0)])


@case
def order_ledger():
    child_tables = {
        "order_items": make_records("order_item_id order_id", (1, 1), (2, 1), (3, 99)),
        "order_returns": make_records("return_id order_id", (1, 2)),
    }
    expected = [
        (1, 7, jan(10), 100, 2, 2, 1, 0, 100, 110, -10, jan(9), jan(9), 1),
        (2, 7, jan(11), 50, 0, 1, 1, 1, 50, 0, 50, jan(13), jan(12), 1),
        (3, 7, None, 20, 0, 0, 0, 0, 0, 0, 20, None, None, 0),
        (4, None, jan(10), None, 0, 0, 0, 0, 0, 0, None, None, None, 0),
    ]
    return Case(PAYMENT_RETRY_TABLES | child_tables, expected)


@case
def anomaly_review_queue():
    orders = PAYMENT_RETRY_TABLES["shop_orders"] + make_records(
        ORDER_COLUMNS, (5, None, jan(10), None)
    )
    expected = [
        (1, 7, jan(10), 100, 1, 0, 1, 1, 0, 1),
        (2, 7, jan(11), 50, 0, 0, 0, 0, 1, 0),
        (4, None, jan(10), None, 0, 1, 0, 0, 0, 0),
        (5, None, jan(10), None, 0, 1, 0, 0, 0, 0),
    ]
    return Case({**PAYMENT_RETRY_TABLES, "shop_orders": orders}, expected)


@case
def merged_customer_value():
    expected = [(2, 2, 2, jan(1), jan(5), 40, 36), (3, 1, 1, None, None, 8, 8)]
    return Case(SHARED_EMAIL_TABLES, [*expected, (4, 1, 0, None, None, 0, 0)])


@case
def merged_executive_kpis():
    return Case(SHARED_EMAIL_TABLES, [(4, 3, 50, 46, 12.5, 0.25)])


@case
def carrier_scorecard():
    shipments = make_records(
        f"{SHIPMENT_COLUMNS} carrier",
        (1, 1, jan(4), jan(5), " post"),
        (2, 1, jan(5), jan(9), "Post"),
        (3, 1, jan(9), jan(8), "PÓST"),
        (4, 1, None, None, None),
        (5, 99, jan(1), jan(2), "post"),
    )
    tables = {
        "shop_orders": make_records(ORDER_COLUMNS, (1, 1, jan(1), 1)),
        "shipments": shipments,
    }
    return Case(
        tables, [("Post", None, 3, 0.6667, 2, 1, 4), (None, None, 1, 0, 0, None, None)]
    )


# Customer 1 is inactive in February and March; customers 2 and 3 are retained for a second month.
CUSTOMER_CHURN_TABLES = {
    "shop_orders": make_records(
        ORDER_COLUMNS,
        (1, 1, jan(31), 10),
        (2, 1, "2024-04-01", 5),
        (3, 2, jan(1), None),
        (4, 2, "2024-02-29", 0.01),
        (5, 3, "2024-03-02", 7),
        (6, 3, "2024-04-02", 1),
        (7, None, "2024-09-01", 99),
    )
}


@case
def cohort_value_matrix():
    expected = [
        (jan(1), 0, 2, 2, 1, 10, 5),
        (jan(1), 1, 2, 1, 0.5, 0.01, 5.01),
        (jan(1), 2, 2, 0, 0, 0, 5.01),
        (jan(1), 3, 2, 1, 0.5, 5, 7.51),
        ("2024-03-01", 0, 1, 1, 1, 7, 7),
        ("2024-03-01", 1, 1, 1, 1, 1, 8),
    ]
    return Case(CUSTOMER_CHURN_TABLES, expected)


@case
def customer_growth_accounting():
    expected = [
        ("2024-01", 2, 2, 0, 0, 0),
        ("2024-02", 1, 0, 1, 0, 1),
        ("2024-03", 1, 1, 0, 0, 1),
        ("2024-04", 2, 0, 1, 1, 0),
    ]
    return Case(CUSTOMER_CHURN_TABLES, expected)


@case
def customer_identity_clusters():
    customers = make_records(
        "customer_id email first_name last_name city",
        (5, "a@x", None, None, None),
        (3, " A@X", "Zoë", "Lee", "York"),
        (9, "b@x", "zoe ", "LEE", "york"),
        (1, " ", "Zoe", "Lee", None),
        (2, " ", "Zoe", "Lee", None),
    )
    return Case(
        {"customers": customers},
        [(5, 3, 3), (3, 3, 3), (9, 3, 3), (1, 1, 1), (2, 2, 1)],
    )


@case
def daily_sales_trend():
    orders = make_records(
        ORDER_COLUMNS,
        (1, 1, jan(1), 10),
        (2, 2, jan(7), 5),
        (3, None, "2024-12-30", None),
    )
    expected = [
        (jan(7), 1, 5, 15, 2, None),
        (jan(8), 0, 0, 5, 2, None),
        (jan(28), 0, 0, 0, 2, None),
        (jan(29), 0, 0, 0, 1, None),
        ("2024-12-29", 0, 0, 0, 0, None),
        ("2024-12-30", 1, 0, 0, 0, 10),
    ]
    days = tuple(day for day, *_ in expected)
    return Case({"shop_orders": orders}, expected, where=f"calendar_date IN {days}")


@case
def dispatch_backlog_by_day():
    orders = make_records(
        f"{ORDER_COLUMNS} order_status",
        (1, 1, jan(1), 10, None),
        (2, 1, jan(2), None, "On Hold"),
        (3, 1, jan(2), 7, "Shipped"),
        (4, 1, jan(5), 99, "cancelled"),
    )
    shipments = make_records(
        SHIPMENT_COLUMNS,
        (1, 1, jan(9), None),
        (2, 1, jan(5), None),
        (3, 3, jan(2), None),
    )
    daily_backlog = [(1, 10, 0), (2, 10, 0), (2, 10, 0), (2, 10, 1), (1, 0, 1)]
    expected = [(jan(day), *metrics) for day, metrics in enumerate(daily_backlog, 1)]
    return Case({"shop_orders": orders, "shipments": shipments}, expected)


@case
def duplicate_order_resolution():
    items = [
        (1, 5, 1),
        (1, None, 2),
        (2, None, 2),
        (2, 5, 1),
        (3, 5, 1),
        (3, 5, 1),
        (3, None, 2),
    ]
    tables = {
        "shop_orders": make_records(
            ORDER_COLUMNS, *((i, 7 if i < 4 else None, jan(1), 9) for i in range(1, 6))
        ),
        "order_items": make_records(
            ORDER_ITEM_COLUMNS, *((i, *item, None) for i, item in enumerate(items))
        ),
        "payments": make_records(
            PAYMENT_COLUMNS,
            (1, 1, "Failed", 9, None),
            (2, 2, "Paid", 9, 9),
            (3, 3, None, 9, 1),
        ),
    }
    return Case(tables, [(2, 1, 9, True, False), (3, 1, 9, False, True)])


@case
def order_funnel_by_channel():
    statuses = {1: None, 2: "Paid", 3: "FAILED"}
    tables = {
        "marketing_channels": make_records(
            "channel_id channel_name", (1, "Mail"), (2, "Unused")
        ),
        "shop_orders": make_records(
            "order_id channel_id", (1, 1), (2, 1), (3, 1), (4, None)
        ),
        "payments": make_records(
            PAYMENT_COLUMNS, *((i, i, status, 5, 0) for i, status in statuses.items())
        ),
        "shipments": make_records(
            SHIPMENT_COLUMNS,
            (1, 1, jan(2), None),
            (2, 1, None, jan(1)),
            (3, 3, jan(1), jan(2)),
        ),
        "reviews": make_records("review_id order_id", (1, 1), (2, 1)),
        "order_returns": make_records("return_id order_id", (1, 3)),
    }
    return Case(
        tables,
        [(1, "Mail", 3, 2, 1, 1, 1, 0, 0.3333), (None, None, 1, 0, 0, 0, 0, 0, 0)],
    )


@case
def order_status_history():
    ts1, ts2, ts3, ts4 = (f"{jan(day)} 12:00:00" for day in range(1, 5))
    updates = make_records(
        "update_id order_id updated_at order_status",
        (9, 1, ts1, "Shipped"),
        (1, 1, ts2, "Lost"),
        (2, 1, ts2, "SHIPPED"),
        (2, 1, ts2, "SHIPPED"),
        (3, 1, ts3, None),
        (4, 1, ts4, "shipped"),
        (5, 1, None, "Lost"),
    )
    periods = [("Shipped", ts1, ts3, 2), (None, ts3, ts4, 1), ("shipped", ts4, None, 1)]
    return Case(
        {"order_updates": updates}, [(1, i, *p) for i, p in enumerate(periods, 1)]
    )


@case
def order_total_reconciliation():
    columns = "order_id total_units subtotal_gbp discount_gbp shipping_fee_gbp order_total_gbp"
    tables = {
        "shop_orders": make_records(
            columns, (1, 3, 20, 2, 3, 22), (2, None, 4, None, 3, None)
        ),
        "order_items": make_records(
            f"{ORDER_ITEM_COLUMNS} unit_price_gbp discount_gbp",
            (1, 1, None, 2, 19, 10, 1),
        ),
    }
    order_1_mismatches = [(1, "units", 3, 2, 1), (1, "discount", 2, 1, 1)]
    return Case(
        tables, [*order_1_mismatches, (2, "subtotal", 4, 0, 4), (2, "total", 0, 3, -3)]
    )


@case
def product_abc_classes():
    revenues = {1: 15, 2: 80, 3: 2.5, 4: 2.5, 5: -1, 6: 500}
    tables = {
        "categories": make_records("category_id", (1,)),
        "products": make_records(
            "product_id category_id", *((i, 1 if i < 6 else 9) for i in revenues)
        ),
        "order_items": make_records(
            ORDER_ITEM_COLUMNS,
            *((i, None, i, 1, revenue) for i, revenue in revenues.items()),
        ),
    }
    top_products = [(2, 80, 1, 80, "A"), (1, 15, 2, 95, "B")]
    return Case(tables, [*top_products, (3, 2.5, 3, 97.5, "C"), (4, 2.5, 4, 100, "C")])


@case
def product_scorecard():
    tables = {
        "products": make_records("product_id cost_gbp", (1, 2), (2, None), (3, 1)),
        "order_items": make_records(
            ORDER_ITEM_COLUMNS,
            (1, None, 1, 3, 10),
            (2, None, 1, None, 5),
            (3, None, 2, 1, 15),
        ),
        "order_returns": make_records(
            "return_id order_item_id", (1, 1), (2, 1), (3, 1)
        ),
        "reviews": make_records(
            "review_id product_id rating", (1, 1, 4), (2, 1, 5), (3, 1, 10)
        ),
    }
    expected = [
        (1, None, 2, 3, 15, 4, 3, 1.5, 3, 4.5, 1),
        (2, None, 1, 1, 15, 0, 0, 0, 0, None, 1),
        (3, None, 0, 0, 0, 0, 0, None, 0, None, 2),
    ]
    return Case(tables, expected)


@case
def refund_reconciliation():
    returns = [
        (1, "Rejected", 5),
        (2, "REFUNDED", 4),
        (3, "Refunded", 2),
        (4, "Refunded", 6),
    ]
    tables = {
        "shop_orders": make_records("order_id order_status", (1, "Cancelled")),
        "payments": make_records(
            "payment_id order_id refund_amount_gbp", (1, 1, 5), (2, 3, 3), (3, 4, 6)
        ),
        "order_returns": make_records(
            "return_id order_id return_status refund_gbp",
            *((r[0], *r) for r in returns),
        ),
    }
    expected = [
        (1, "Cancelled", 5, 0, 5, "refund_without_return"),
        (2, None, 0, 4, -4, "return_without_refund"),
        (3, None, 3, 2, 1, "amounts_differ"),
    ]
    return Case(tables, expected)


@case
def revenue_cube():
    orders = make_records(
        f"{ORDER_COLUMNS} ship_region",
        (1, 7, jan(1), 1, " wales"),
        (2, 7, None, 1.01, "Wales"),
    )
    regions = {0: "Wales", 1: None, 2: "Wales", 3: None}
    expected = [
        row
        for grouping_id, region in regions.items()
        for row in (
            (grouping_id, "2024-01", None, region, 1, 1, 1, 1),
            (grouping_id, None, None, region, 1, 1, 1.01, 1.01),
            (grouping_id + 4, None, None, region, 2, 1, 2.01, 1.01),
        )
    ]
    return Case({"shop_orders": orders}, expected)


@case
def rfm_customer_scores():
    purchases = [
        (1, 1, 10),
        (2, 11, 40),
        (3, 21, 30),
        (4, 21, 99),
        (5, 30, 25),
        (5, 31, 25),
    ]
    orders = [
        (i, customer_id, f"2025-12-{day:02d}", total)
        for i, (customer_id, day, total) in enumerate(purchases, 1)
    ]
    tables = {
        "shop_orders": make_records(ORDER_COLUMNS, *orders),
        "payments": make_records(PAYMENT_COLUMNS, (1, 4, "Failed", 0, 0)),
    }
    expected = [
        (1, 30, 1, 10, 1, 1, 1, 3, "At-Risk"),
        (2, 20, 1, 40, 1, 1, 3, 5, "At-Risk"),
        (3, 10, 1, 30, 2, 2, 2, 6, "Promising"),
        (4, 10, 1, 0, 3, 3, 1, 7, "Promising"),
        (5, 0, 2, 50, 4, 4, 4, 12, "Champions"),
    ]
    return Case(tables, expected)


@case
def unverified_reviews():
    reviews = [
        (9, 5, 7, 5),
        (1, 6, 8, 5),
        (1, None, 7, 5),
        (1, 5, 7, 4),
        (1, 5, None, 5),
        (1, 5, 7, 6),
    ]
    tables = {
        "shop_orders": make_records(ORDER_COLUMNS, (1, 7, jan(5), 1)),
        "order_items": make_records(
            ORDER_ITEM_COLUMNS, (1, 1, 5, 1, 1), (2, 1, 5, 1, 1)
        ),
        "reviews": make_records(
            "review_id order_id product_id customer_id review_date",
            *((i, *ids, jan(day)) for i, (*ids, day) in enumerate(reviews, 1)),
        ),
    }
    reasons = ["no_order", "other_customer", "product_not_in_order", "before_order"]
    return Case(
        tables, [*enumerate(reasons, 1), (6, "posted_twice")], "review_id reason"
    )


CHARGES = [
    (1, "Paid", 5),
    (1, None, 5),
    (1, "Paid", 5),
    (2, "Failed", 8),
    (2, "Paid", 8),
]
CHARGE_TABLES = {
    "payments": make_records(
        PAYMENT_COLUMNS, *((i, *charge, 0) for i, charge in enumerate(CHARGES, 1))
    )
}


@case
def duplicate_payments():
    return Case(CHARGE_TABLES, [(1, 5, 1, 3, 10)])


@case
def underpaid_orders():
    tables = {
        "shop_orders": make_records(
            ORDER_COLUMNS, *((i, 7, jan(1), 15) for i in (1, 2, 3, 4))
        ),
        "shipments": make_records(
            SHIPMENT_COLUMNS, *((i, i, jan(i), None) for i in (1, 2, 3))
        ),
    }
    return Case(
        CHARGE_TABLES | tables, [(2, 7, 15, jan(2), 8, 7), (3, 7, 15, jan(3), 0, 15)]
    )


@case
def return_exceptions():
    returns = make_records(
        "return_id order_id order_item_id return_date return_status refund_gbp",
        (1, 1, 1, jan(5), "Refunded", 6),
        (2, 2, 1, jan(6), "Refunded", 5),
        (3, 1, 1, jan(4), "Rejected", 10),
        (4, 1, 2, jan(5), "Refunded", 10),
    )
    tables = {
        "shop_orders": make_records(ORDER_COLUMNS, (1, 7, jan(5), 20)),
        "order_items": make_records(
            ORDER_ITEM_COLUMNS, (1, 1, 5, 1, 10), (2, 1, 6, 1, 10)
        ),
        "order_returns": returns,
    }
    over_refunds = [(1, "refunds_exceed_line"), (2, "refunds_exceed_line")]
    return Case(
        tables,
        [*over_refunds, (2, "other_order"), (3, "before_order")],
        "return_id finding",
    )


@case
def stored_table_validation():
    codes = [(1, "😊" * 10), (1, "ten chars  "), (None, None), (2, "x")]
    expected = [
        ("category_id", "primary_key", 4, 3, None, None, False),
        ("category_code", "max_length", 4, 1, 10, 11, False),
        ("category_name", "max_length", 4, 0, 100, None, True),
        ("category_name_raw", "max_length", 4, 0, 100, None, True),
    ]
    tables = {"categories": make_records("category_id category_code", *codes)}
    return Case(
        tables, [("categories", *row) for row in expected], where="row_count > 0"
    )


@case
def sql_label_groups():
    groups = [("CANCELLED", 1, 1), ("Cancelled ", 1, 1), (None, 0, 2), (None, 0, 4)]
    return Case(
        PAYMENT_RETRY_TABLES,
        [*groups, ("Failed", 1, 1), ("Paid", 2, 2)],
        "label spellings row_count",
    )


@case
def sales_fact_table():
    items = [(1, 5), (1, 5), (1, 5), (1, -2), (2, 0), (2, None), (99, 1)]
    tables = {
        "shop_orders": make_records(
            ORDER_COLUMNS, (1, 7, None, 10), (2, 7, None, -0.03), (3, 7, None, None)
        ),
        "payments": make_records(
            PAYMENT_COLUMNS, (1, 1, "Paid", 10, 8), (2, 3, "Failed", 0, 0)
        ),
        "products": make_records("product_id cost_gbp", (1, 0.25)),
        "order_items": make_records(
            ORDER_ITEM_COLUMNS,
            *(
                (i, order_id, i, 2, total)
                for i, (order_id, total) in enumerate(items, 1)
            ),
        ),
    }
    expected = [
        (1, 3.34, 0.67, 0.17),
        (2, 3.33, 0.67, None),
        (3, 3.33, 0.66, None),
        (4, 0, 0, None),
        (5, -0.02, -0.02, None),
        (6, -0.01, -0.01, None),
        (None, None, 0, None),
    ]
    return Case(
        tables, expected, "order_item_id gross_revenue_gbp net_revenue_gbp margin_gbp"
    )


@case
def deduplicate_shop_tables():
    tables = {
        "customers": SHARED_EMAIL_TABLES["customers"],
        "shop_orders": make_records(
            ORDER_COLUMNS,
            (1, 1, jan(1), 9),
            (2, 2, jan(1), 9),
            (3, 3, None, 9),
            (4, 3, None, 9),
        ),
        "order_items": make_records("order_item_id order_id", (1, 1), (2, 2)),
        "order_returns": make_records(
            "return_id order_id order_item_id", (1, 1, 2), (2, 1, 1)
        ),
        "reviews": make_records("review_id order_id customer_id", (1, 1, 1), (2, 2, 1)),
    }
    expected = [
        ("customers", 1, "merged", 2),
        ("shop_orders", 1, "repointed", 2),
        ("shop_orders", 2, "duplicate", 1),
        ("order_items", 2, "parent_removed", None),
        ("order_returns", 1, "parent_removed", None),
        ("reviews", 1, "repointed", 2),
        ("reviews", 2, "parent_removed", None),
    ]
    return Case(tables, expected)


@case
def payment_failure_bursts():
    # 18 successes give a baseline failure rate of 1/20, so the p-value is 0.0025 for two failures
    # in two attempts and 0.00725 for two in three. The voucher successes are 29 days before its
    # failures.
    attempts = [
        (method, 1, "Paid") for method in ("card", None, "voucher") for _ in range(18)
    ]
    attempts += [
        (" Card", 29, "FAILED"),
        ("", 2, "Failed"),
        ("voucher", 30, "Failed"),
    ] * 2
    attempts += [(None, 2, "Paid")]
    rows = [
        (i, method, f"{jan(day)} 23:59:59", status)
        for i, (method, day, status) in enumerate(attempts)
    ]
    payments = make_records(
        "payment_id payment_method payment_date payment_status", *rows
    )
    return Case({"payments": payments}, [(jan(29), "card", 2, 2, 18, 0, 1, 0.05)])


@case
def time_to_second_order():
    purchases = [(1, 1), (1, 1), (2, 1), (2, 11), (2, 12), (3, 21), (4, 1), (4, 31)]
    orders = [
        (i, customer_id, f"2025-12-{day:02d}", 1)
        for i, (customer_id, day) in enumerate(purchases)
    ]
    tables = {
        "customers": make_records(
            "customer_id email", *((i, f"{i}@x") for i in range(1, 6))
        ),
        "shop_orders": make_records(ORDER_COLUMNS, *orders, (9, 3, "2026-01-01", 1)),
    }
    return Case(
        tables,
        [(None, 0, 4, 1, 0, 0.25), (None, 10, 3, 1, 1, 0.5), (None, 30, 1, 1, 0, 1)],
    )


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected queries concurrently, using separate sessions to isolate temp views."""

    def run_case(name: str, data_dir) -> list[tuple]:
        test_case = CASES[name]()
        result_df = QUERIES[name](
            spark.newSession(), write_shop(data_dir, **test_case.tables)
        )
        return collect_simplified_rows(
            result_df.filter(test_case.where), *test_case.columns.split()
        )

    names = [
        i.callspec.params["name"]
        for i in request.session.items
        if i.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert to_multiset(results[name].result()) == to_multiset(CASES[name]().expected)
