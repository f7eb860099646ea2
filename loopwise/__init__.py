"""Loopwise: storage and analysis of road-traffic detector time series on Apache Spark."""

__version__ = "0.1.0"
