"""Daily and monthly time series. Window size is bounded by the date range, not the data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import coalesce_zero


def fill_calendar(
    totals: DataFrame, date_col: str, until_last: str, unit: str = "day"
) -> DataFrame:
    """Zero-fill missing days or months in a time series of totals.

    The series ends on the last date where the ``until_last`` column is positive.
    """
    date_window = Window.orderBy(date_col)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    end_date = F.max(F.when(F.col(until_last) > 0, F.col(date_col))).over(full_window)
    gap_end = F.least(F.lead(date_col).over(date_window) - 1, end_date)
    is_observed = F.col("_date") == F.col(date_col)
    measures = [name for name in totals.columns if name != date_col]
    return (
        totals.withColumn("_gap_end", gap_end)
        .filter(F.col(date_col) <= F.col("_gap_end"))
        .withColumn(
            "_date",
            F.explode(F.sequence(date_col, "_gap_end", F.expr(f"interval 1 {unit}"))),
        )
        .select(
            F.col("_date").alias(date_col),
            *(
                coalesce_zero(F.when(is_observed, F.col(name))).alias(name)
                for name in measures
            ),
        )
    )
