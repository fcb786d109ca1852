"""Reports on sales, products, customers, fulfilment and anomalies."""
