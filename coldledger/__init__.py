"""Audited analytics for a chilled-goods distributor, built on Spark DataFrames."""

__version__ = "0.1.0"
