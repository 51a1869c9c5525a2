"""stocktake: inventory-loss analytics for retail store visits on Apache Spark.

The library cleans item-level visit lines, enriches them with zip-level public data,
builds per-visit lag features, profiles and segments stores, fits one regression model
per segment, forecasts each store several visits ahead, backtests the forecasts against
a last-visit baseline and flags stores that lose far more than their neighbours.

Every stage is a DataFrame -> DataFrame function or a fitted model whose heavy work runs
as Spark jobs; only small, bounded results (statistics, coefficients, centroids) ever
reach the driver.
"""

__version__ = "0.1.0"
