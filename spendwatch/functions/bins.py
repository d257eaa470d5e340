"""Logarithmic binning, which maps any number of values to a bounded number of bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, log, when

# Upper bound on the absolute natural logarithm of a non-zero double.
_LOG_RANGE = 746.0


def log_bin(value: Column, resolution: int) -> Column:
    """Return an order-preserving bin index, with ``resolution`` bins per factor of e.

    Zero has its own bin, and bins get narrower towards zero.
    """
    log_magnitude = least(log(F.abs(value)), lit(_LOG_RANGE))
    bin_index = floor((log_magnitude + _LOG_RANGE) * resolution)
    return when(value > 0, bin_index).when(value < 0, -bin_index).otherwise(0)
