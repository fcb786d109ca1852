"""Business rules shared by the audits, views, reports and streaming jobs.

Rules reference columns by their source table names. A comparison with null is null, which filters
and :func:`tillroll.functions.numbers.flag` treat as false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import matches_label, is_missing, normalised

LATE_AFTER_DAYS = 3

# Orders that match on these columns are likely duplicate submissions.
DUPLICATE_ORDER_KEY = ("customer_id", "order_date", "order_total_gbp")


def order_cancelled() -> Column:
    """Check whether the order was cancelled."""
    return matches_label("order_status", "Cancelled")


def payment_failed() -> Column:
    """Check whether the payment attempt failed."""
    return matches_label("payment_status", "Failed")


def payment_method() -> Column:
    """Return the trimmed, lowercase payment method, or ``unknown`` if it is missing."""
    return F.when(is_missing("payment_method"), "unknown").otherwise(
        normalised("payment_method")
    )


def payment_settled() -> Column:
    """Check whether the payment status is ``Paid``."""
    return matches_label("payment_status", "Paid")


def payment_charged() -> Column:
    """Check whether the payment has a positive amount and did not fail."""
    return (F.col("amount_paid_gbp") > 0) & ~payment_failed()


def return_refunded() -> Column:
    """Check whether the return was refunded."""
    return matches_label("return_status", "Refunded")


def over_refunded() -> Column:
    """Check whether the refund exceeds the amount paid."""
    return F.col("refund_amount_gbp") > F.col("amount_paid_gbp")


def failed_but_charged() -> Column:
    """Check whether a failed payment has a positive amount paid."""
    return payment_failed() & (F.col("amount_paid_gbp") > 0)


def cancelled_but_paid() -> Column:
    """Check whether a cancelled order has a settled payment."""
    return order_cancelled() & payment_settled()


def shipped_before_order(shipped: str = "shipped_date") -> Column:
    """Check whether the shipping date precedes the order date."""
    return F.col(shipped) < F.col("order_date")


def delivered_before_shipped() -> Column:
    """Check whether the delivery date precedes the shipping date."""
    return F.col("delivered_date") < F.col("shipped_date")


def dispatch_days() -> Column:
    """Return the number of days from order to dispatch."""
    return F.datediff("shipped_date", "order_date")


def transit_days() -> Column:
    """Return the number of days from dispatch to delivery."""
    return F.datediff("delivered_date", "shipped_date")


def dispatched_late(threshold_days: int = LATE_AFTER_DAYS) -> Column:
    """Check whether dispatch took more than ``threshold_days`` days."""
    return dispatch_days() > threshold_days


def line_value() -> Column:
    """Return the order line value before discount."""
    return F.col("quantity") * F.col("unit_price_gbp")


def valid_rating() -> Column:
    """Return the rating if it is between 1 and 5 inclusive, otherwise null."""
    return F.when(F.col("rating").between(1, 5), F.col("rating"))


def explode_matching_conditions(**conditions: Column) -> Column:
    """Emit one row per matching condition, containing the condition's name."""
    return F.explode(
        F.array_compact(F.array(*(F.when(c, name) for name, c in conditions.items())))
    )
