"""Roomtide: batch and streaming analytics for a city's building sensors, on PySpark."""

__version__ = "0.1.0"
