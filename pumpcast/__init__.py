"""Glucose forecasting from insulin-pump logs on Apache Spark."""

__version__ = "0.1.0"
