"""Spark session helpers. The library works with any session and in any session time zone."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Target compressed bytes per task, for data that is dozens of times larger in memory.
TASK_BYTES = "spark.spendwatch.taskBytes"
_DEFAULT_TASK_BYTES = 4 << 20

# Spark's default size estimate for a source of unknown size.
_UNKNOWN_SIZE = 2**63 - 1

_DEFAULTS = {
    "spark.app.name": "spendwatch",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch runs the same plans, so cache and reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that defaults to UTC. Cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.config(map={**_DEFAULTS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM (local mode)."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to the number of cores in local mode."""
    if is_single_process(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def _get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES, None) or _DEFAULT_TASK_BYTES)


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the tasks needed to use all cores with at most `TASK_BYTES` of source data each.

    Does not trigger a job. Falls back to the shuffle partition count if any source size is unknown.
    """
    spark = rows.sparkSession
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    if max(sizes) >= _UNKNOWN_SIZE:
        return get_shuffle_partitions(spark)
    return max(
        math.ceil(sum(sizes) / _get_task_bytes(spark)),
        spark.sparkContext.defaultParallelism,
    )


def limit_task_size(source: DataFrame) -> AbstractContextManager[None]:
    """Limit scan and shuffle tasks over ``source`` to `TASK_BYTES` within a ``with`` block.

    Spark sizes tasks by compressed bytes. Panes and overlapping windows compress so well that a
    default-sized task would sort or aggregate gigabytes.
    """
    spark = source.sparkSession
    task_bytes = _get_task_bytes(spark)
    num_partitions = max(2 * estimate_task_count(source), get_shuffle_partitions(spark))
    settings = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": task_bytes // 4,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
    }
    return session_settings(spark, {key: str(value) for key, value in settings.items()})


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across all cores only if at least half of them would otherwise be idle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 2 * rows.rdd.getNumPartitions() <= cores else rows


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings for the duration of a ``with`` block, then restore the previous values."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if previous_values[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if previous_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_values[key])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
