"""Qualifying analytics and lap-time forecasting on Apache Spark."""

__version__ = "0.1.0"
