-- Each month's net revenue against that of the row before it.
SELECT order_month, net_revenue_gbp,
    round(
        ((net_revenue_gbp - previous) * 10000000)::HUGEINT
        // nullif(previous * 100, 0)::HUGEINT * 0.001, 2
    ) AS mom_growth_pct
FROM (
    SELECT *, lag(net_revenue_gbp) OVER (ORDER BY order_month NULLS FIRST) AS previous
    FROM ${monthly_kpis}
)
