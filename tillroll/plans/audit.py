"""Data quality audit of the raw tables: runs nine checks and saves their results and a summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.rows import union_all
from tillroll.quality import profile
from tillroll.session import run_concurrently
from tillroll.sinks.runs import Run
from tillroll.sources.shop import Shop

MISSING_VALUE_SCANS = {
    "missing_customer_fields": profile.missing_customer_fields,
    "missing_payment_method": profile.missing_payment_method,
    "missing_review_text": profile.missing_review_text,
}

EXCEPTION_CHECKS = {
    "duplicate_emails": profile.duplicate_emails,
    "category_name_mismatches": profile.category_name_mismatches,
    "payment_exceptions": profile.payment_exceptions,
    "shipping_sequence_exceptions": profile.shipping_sequence_exceptions,
    "discount_exceptions": profile.discount_exceptions,
}

CHECKS = {"row_counts": profile.row_counts, **MISSING_VALUE_SCANS, **EXCEPTION_CHECKS}


def write_audit(shop: Shop, run: Run) -> DataFrame:
    """Write each check's result and a summary under ``audit/``, and return the summary."""
    results = run_concurrently(
        shop.spark,
        lambda name: run.save(f"audit/{name}", lambda: CHECKS[name](shop)),
        CHECKS,
    )
    row_counts = results["row_counts"].select(
        F.concat(F.lit("rows_"), "table_name").alias("check_name"), "row_count"
    )
    missing_counts = [
        results[name].unpivot([], None, "check_name", "row_count")
        for name in MISSING_VALUE_SCANS
    ]
    exception_counts = profile.count_rows(
        {name: results[name] for name in EXCEPTION_CHECKS}, "check_name"
    )
    return run.save(
        "audit/summary",
        lambda: union_all([row_counts, *missing_counts, exception_counts]).hint(
            "rebalance"
        ),
    )
