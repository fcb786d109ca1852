"""Entry points that run each report on the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.cleaning.customers import with_merged_accounts
from tillroll.reports import (
    anomalies,
    cohorts,
    customers,
    dashboards,
    fulfilment,
    kpis,
    payment_failures,
    products,
    rfm,
    sales,
)
from tillroll.sources.shop import Shop


def top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 orders with the highest totals."""
    return sales.top_orders(Shop.from_parquet(spark, data_dir))


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status."""
    return sales.orders_by_status(Shop.from_parquet(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and gross revenue per month."""
    return sales.revenue_by_month(Shop.from_parquet(spark, data_dir))


def aov_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value per shipping region."""
    return sales.aov_by_region(Shop.from_parquet(spark, data_dir))


def above_average_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total exceeds the average order value."""
    return sales.above_average_orders(Shop.from_parquet(spark, data_dir))


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net revenue and month-over-month growth."""
    return sales.mom_growth(Shop.from_parquet(spark, data_dir))


def channel_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by marketing channel."""
    return sales.channel_efficiency(Shop.from_parquet(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, active customers, revenue and order value by month."""
    return kpis.monthly_kpis(Shop.from_parquet(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with business totals and the share of repeat orders."""
    return kpis.executive_kpis(Shop.from_parquet(spark, data_dir))


def merged_executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the executive KPIs with customer accounts deduplicated by email."""
    return kpis.executive_kpis(with_merged_accounts(Shop.from_parquet(spark, data_dir)))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six headline KPIs, counting each order once."""
    return kpis.headline_kpis(Shop.from_parquet(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, channel and region, including all subtotals."""
    return dashboards.revenue_cube(Shop.from_parquet(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales with rolling and prior-year metrics."""
    return dashboards.daily_sales_trend(Shop.from_parquet(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and estimated profit by category."""
    return products.category_performance(Shop.from_parquet(spark, data_dir))


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns per sold order item by category."""
    return products.return_rate_by_category(Shop.from_parquet(spark, data_dir))


def top_products_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products by revenue with their share of total revenue."""
    return products.top_products_by_share(Shop.from_parquet(spark, data_dir))


def return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank return reasons by frequency and sum the refunds for each."""
    return products.return_reasons(Shop.from_parquet(spark, data_dir))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's sales, returns, ratings and rank in its category."""
    return products.product_scorecard(Shop.from_parquet(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue."""
    return products.product_abc_classes(Shop.from_parquet(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 customers with the highest net revenue."""
    return customers.top_customers(Shop.from_parquet(spark, data_dir))


def repeat_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat customer rate per channel."""
    return customers.repeat_rate_by_channel(Shop.from_parquet(spark, data_dir))


def purchase_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each customer's orders."""
    return customers.purchase_cadence(Shop.from_parquet(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and value of the four RFM segments."""
    return rfm.rfm_segments(Shop.from_parquet(spark, data_dir))


def rfm_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary quartiles and segment."""
    return rfm.rfm_customer_scores(Shop.from_parquet(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers by cohort month and month offset."""
    return cohorts.cohort_retention(Shop.from_parquet(spark, data_dir))


def cohort_value_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative value per cohort and month."""
    return cohorts.cohort_value_matrix(Shop.from_parquet(spark, data_dir))


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month."""
    return cohorts.customer_growth_accounting(Shop.from_parquet(spark, data_dir))


def shipping_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average dispatch and transit days and the late dispatch rate."""
    return fulfilment.shipping_kpis(Shop.from_parquet(spark, data_dir))


def rating_by_ship_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by dispatch lag."""
    return fulfilment.rating_by_ship_lag(Shop.from_parquet(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late dispatches and transit time percentiles per carrier and service."""
    return fulfilment.carrier_scorecard(Shop.from_parquet(spark, data_dir))


def dispatch_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of orders awaiting dispatch."""
    return fulfilment.dispatch_backlog_by_day(Shop.from_parquet(spark, data_dir))


def order_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order funnel per channel, from placed to reviewed or returned."""
    return fulfilment.order_funnel_by_channel(Shop.from_parquet(spark, data_dir))


def orders_above_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders at or above the 99th percentile of order value."""
    return anomalies.orders_above_percentile(Shop.from_parquet(spark, data_dir))


def top_tile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1% of orders by value."""
    return anomalies.top_tile_orders(Shop.from_parquet(spark, data_dir))


def manual_review_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments or shipments fail a data quality check."""
    return anomalies.manual_review_orders(Shop.from_parquet(spark, data_dir))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with the same customer, date and total."""
    return anomalies.duplicate_orders(Shop.from_parquet(spark, data_dir))


def payment_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily failure spikes per payment method relative to the preceding four weeks."""
    return payment_failures.detect_failure_bursts(Shop.from_parquet(spark, data_dir))


def time_to_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative probability of a second order by channel and days since the first."""
    return customers.time_to_second_order(Shop.from_parquet(spark, data_dir))
