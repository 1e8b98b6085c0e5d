"""Delivery-zone forecasting and rider planning on Spark."""

__version__ = "0.1.0"
