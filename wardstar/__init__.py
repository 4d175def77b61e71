"""Spark pipeline that loads hospital admission CSV files into a star schema and builds reports."""

__version__ = "0.1.0"
