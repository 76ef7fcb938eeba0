"""panelcast: count time series by category on Spark.

The library turns keyed count feeds (records per court, case type and day or
month) into panels, profiles the largest categories, repairs their labels,
decomposes and correlates the series, fits vector autoregressions for every
panel at once, forecasts and scores them. Every operator takes and returns
Spark DataFrames; per-series numerical work runs in Arrow-batched grouped
pandas functions, everything else in built-in Spark expressions.
"""

__version__ = "0.1.0"
