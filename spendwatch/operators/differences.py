"""Detect added and removed rows in tables that have no key and may contain duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct


def diff_row_counts(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return each ``row`` whose count changed, with ``surplus`` as current minus previous count."""
    row = struct(*current_df.columns).alias("row")
    signed = current_df.select(row, lit(1).alias("sign")).union(
        previous_df.select(row, lit(-1))
    )
    return (
        signed.groupBy("row")
        .agg(F.sum("sign").alias("surplus"))
        .where(col("surplus") != 0)
    )


def added_rows(diff_df: DataFrame) -> DataFrame:
    """Return the added rows from a `diff_row_counts` result, one per added occurrence."""
    copies = explode(sequence(lit(1), "surplus"))
    return diff_df.where(col("surplus") > 0).select("row", copies).select("row.*")


def has_removed_rows(diff_df: DataFrame) -> bool:
    """Return whether a `diff_row_counts` result shows any updated or deleted rows."""
    return not diff_df.where(col("surplus") < 0).isEmpty()
