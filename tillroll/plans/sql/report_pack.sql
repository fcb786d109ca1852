-- The place and the number of rows of each standing report.
SELECT * FROM (
    VALUES
        ('top_orders', 1, (SELECT count(*) FROM ${top_orders})),
        ('orders_by_status', 2, (SELECT count(*) FROM ${orders_by_status})),
        ('revenue_by_month', 3, (SELECT count(*) FROM ${revenue_by_month})),
        ('aov_by_region', 4, (SELECT count(*) FROM ${aov_by_region})),
        ('category_performance', 5, (SELECT count(*) FROM ${category_performance})),
        ('top_customers', 6, (SELECT count(*) FROM ${top_customers})),
        ('above_average_orders', 7, (SELECT count(*) FROM ${above_average_orders})),
        ('return_rate_by_category', 8, (SELECT count(*) FROM ${return_rate_by_category})),
        ('mom_growth', 9, (SELECT count(*) FROM ${mom_growth})),
        ('repeat_rate_by_channel', 10, (SELECT count(*) FROM ${repeat_rate_by_channel})),
        ('rfm_segments', 11, (SELECT count(*) FROM ${rfm_segments})),
        ('purchase_cadence', 12, (SELECT count(*) FROM ${purchase_cadence})),
        ('top_products_by_share', 13, (SELECT count(*) FROM ${top_products_by_share})),
        ('cohort_retention', 14, (SELECT count(*) FROM ${cohort_retention})),
        ('shipping_kpis', 15, (SELECT count(*) FROM ${shipping_kpis})),
        ('rating_by_ship_lag', 16, (SELECT count(*) FROM ${rating_by_ship_lag})),
        ('return_reasons', 17, (SELECT count(*) FROM ${return_reasons})),
        ('channel_efficiency', 18, (SELECT count(*) FROM ${channel_efficiency})),
        ('executive_kpis', 19, (SELECT count(*) FROM ${executive_kpis})),
        ('orders_above_percentile', 20, (SELECT count(*) FROM ${orders_above_percentile})),
        ('top_tile_orders', 21, (SELECT count(*) FROM ${top_tile_orders})),
        ('manual_review_orders', 22, (SELECT count(*) FROM ${manual_review_orders})),
        ('duplicate_orders', 23, (SELECT count(*) FROM ${duplicate_orders})),
        ('monthly_kpi_report', 24, (SELECT count(*) FROM ${monthly_kpi_report}))
) AS pack (report_name, report_no, row_count)
