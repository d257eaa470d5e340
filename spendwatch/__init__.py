"""Per-user outlier detection for payment transactions, for PySpark batch and streaming jobs."""

__version__ = "0.1.0"
