-- What the published monthly view holds.
SELECT * FROM ${monthly_kpis}
