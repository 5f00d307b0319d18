"""Tillhouse: a retail lakehouse on PySpark, from raw feeds to a star schema and its reports."""

__version__ = "0.1.0"
