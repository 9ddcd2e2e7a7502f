"""Spark analytics for identifying device conditions and apps associated with battery drain."""

__version__ = "0.1.0"
