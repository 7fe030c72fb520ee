"""Market-quote analytics on Apache Spark: feed parsing, cleaning, statistics, forecasts and serving tables."""

__version__ = "0.1.0"
