"""Running totals and rankings that never sort a whole group in one task.

The caller supplies ``block``, an expression that is non-decreasing in the sort order and splits
each group into ranges of manageable size. Rows are scanned within their block, then offset by the
total of the preceding blocks. Only those totals, one row per block, are shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from spendwatch.session import get_shuffle_partitions

# Number of hash blocks in `with_index`. Fixed to keep the indices deterministic.
_INDEX_BLOCKS = 4096


@dataclass(frozen=True)
class OrderedScan:
    """A prefix scan grouped by ``keys``, sorted by ``order`` and partitioned by ``block``.

    The window frame covers all rows up to and including the current row and its ties. With
    ``strict``, it covers only rows with a smaller ``order``, which must then be an integer.
    """

    keys: Sequence[str]
    order: Column
    block: Column
    strict: bool = False

    def sums(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add each value's running sum as ``<name>`` and its group total as ``<name>_total``."""
        return self._run(df, values, F.sum, _null_safe_add, totals=True)

    def maxima(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add each value's running maximum as ``<name>``; null until the first non-null value."""
        return self._run(df, values, F.max, greatest, totals=False)

    def _run(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        totals: bool,
    ) -> DataFrame:
        df_with_block = df.withColumn("_block", self.block)
        block_key = [*self.keys, "_block"]
        block_window = Window.partitionBy(*self.keys).orderBy("_block")
        preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
        all_blocks = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        block_offsets = (
            df_with_block.groupBy(*block_key)
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .select(
                *block_key,
                *(
                    aggregate(name).over(preceding_blocks).alias(f"_{name}")
                    for name in values
                ),
                *(
                    aggregate(name).over(all_blocks).alias(f"{name}_total")
                    for name in values
                    if totals
                ),
            )
        )
        running_window = (
            Window.partitionBy(*block_key)
            .orderBy(self.order)
            .rangeBetween(
                Window.unboundedPreceding, -1 if self.strict else Window.currentRow
            )
        )
        running_columns = {
            name: combine(col(f"_{name}"), aggregate(value).over(running_window))
            for name, value in values.items()
        }
        temp_columns = [f"_{name}" for name in values]
        return (
            df_with_block.join(block_offsets, block_key, "left")
            .withColumns(running_columns)
            .drop("_block", *temp_columns)
        )


def _null_safe_add(one: Column, other: Column) -> Column:
    return coalesce(one, lit(0)) + coalesce(other, lit(0))


def with_index(df: DataFrame, unique_key: str) -> DataFrame:
    """Add a contiguous, zero-based ``index`` whose order depends only on ``unique_key``."""
    scan = OrderedScan(
        [], col(unique_key), pmod(xxhash64(unique_key), lit(_INDEX_BLOCKS))
    )
    indexed = scan.sums(df, {"index": lit(1)})
    return indexed.select(*df.columns, (col("index") - 1).alias("index"))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: Column
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based ``position``.

    Spark pushes a group limit below the shuffle only if it is small and constant. To support
    per-group limits, this limits salted subgroups first, then ranks the remaining rows together.
    """
    num_salts = lit(min(get_shuffle_partitions(df.sparkSession), 256))
    salted = df.withColumn("_salt", pmod(spark_partition_id(), num_salts))
    for partition_keys in ([*keys, "_salt"], keys):
        position = row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        salted = salted.withColumn("position", position).where(col("position") <= limit)
    return salted.drop("_salt")
