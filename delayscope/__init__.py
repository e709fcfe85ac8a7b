"""Spark-native analytics for late deliveries in marketplace order data.

The package turns raw order, item, payment, review, product, customer, seller and
GPS tables into one analytical row per delivered order, answers exploratory and
dashboard questions about late deliveries, trains and calibrates late-delivery
classifiers with Spark ML, evaluates them with cost-aware thresholds, scores
uploaded requests in batch or as a stream, and simplifies state boundary tables.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees one
lazy plan per job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
