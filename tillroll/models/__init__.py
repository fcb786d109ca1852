"""Models trained on historical shop data using Spark aggregations and MLlib.

Predictive models train only on data available before a cutoff date and return the actual outcome
alongside each prediction, so every run doubles as a backtest.
"""
