"""Trip analytics on Spark: clean, label and report on taxi trip records."""

__version__ = "0.1.0"
