"""Load data with Spark and validate it against the source."""

__version__ = "0.1.0"
