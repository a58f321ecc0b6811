"""Ingestion, reporting and forecasting for e-commerce event data on Apache Spark."""

__version__ = "0.1.0"
