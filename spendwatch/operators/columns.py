"""Helpers for controlling when column expressions are evaluated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated only once per row. Use this for expensive expressions.

    The optimizer inlines a regular column's expression into every filter that references it.
    Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode_outer(array(expression)))
