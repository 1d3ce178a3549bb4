"""Type, reshape, join and publish semi-structured tables on Spark."""

__version__ = "0.1.0"
