"""Larder: the bronze, silver and gold tables of a consumer-goods seller, on plain Apache Spark."""

__version__ = "0.1.0"
