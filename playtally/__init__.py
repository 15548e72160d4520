"""Daily statistics and player analytics for online games, on Apache Spark."""

__version__ = "0.1.0"
