"""Spark jobs for periodic snapshots of market prices and order books."""

__version__ = "0.1.0"
