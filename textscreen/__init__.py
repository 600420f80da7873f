"""Screen large collections of text records for a rare class using Apache Spark."""

__version__ = "0.1.0"
