"""Market food price analytics on Spark: preparation, exploration, forecasting and dashboard data."""

__version__ = "0.1.0"
