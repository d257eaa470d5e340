"""Tests that task count, not task size, grows with input. All users and payments are synthetic."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from spendwatch import schemas
from spendwatch.operators.revisions import current_baselines
from spendwatch.plans import statistics
from spendwatch.session import session_settings
from spendwatch.sources.tables import BatchLog
from spendwatch.streaming.current_baselines import CurrentBaselines
from tests.builders import (
    timestamp_at,
    make_df,
    make_payment,
    make_revision,
    write_tables,
)
from tests.compare import get_physical_plan, collect_column

NUM_USERS = 2_000
NUM_WINDOWS = 30 * NUM_USERS


@pytest.fixture(autouse=True)
def tiny_tasks(spark):
    settings = {
        "spark.spendwatch.taskBytes": "2048",
        "spark.sql.shuffle.partitions": "2",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def archive(tmp_path):
    payments = [
        make_payment(600, 1.0 + user, f"user {user}") for user in range(NUM_USERS)
    ]
    return write_tables(tmp_path, transactions=payments)


def count_rows_per_file(folder):
    files_df = folder.spark.read.parquet(folder.path).select(
        input_file_name().alias("file")
    )
    return Counter(collect_column(files_df, "file")).values()


def test_sliding_window_partitions_shrink_with_target_task_size(spark, archive):
    def get_max_partition_rows(task_bytes):
        with session_settings(spark, {"spark.spendwatch.taskBytes": str(task_bytes)}):
            windows_df = statistics.sliding_window_stats(spark, archive)
        rows_per_partition = Counter(
            collect_column(windows_df.withColumn("task", spark_partition_id()), "task")
        )
        assert rows_per_partition.total() == NUM_WINDOWS
        return max(rows_per_partition.values())

    input_bytes = Path(archive, "transactions.parquet").stat().st_size
    bytes_per_core = input_bytes // spark.sparkContext.defaultParallelism
    assert (
        get_max_partition_rows(bytes_per_core // 4)
        < get_max_partition_rows(bytes_per_core) / 2
    )


def test_sliding_window_shuffle_partition_counts_scale_with_input_size(spark, archive):
    input_bytes = Path(archive, "transactions.parquet").stat().st_size
    plan = get_physical_plan(statistics.sliding_window_stats(spark, archive))
    partition_counts = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    assert (
        len(partition_counts) == 2
        and min(map(int, partition_counts)) >= input_bytes / 2048
    )
    assert "Aggregate" not in plan.rpartition("Exchange")[2]


def test_baseline_bootstrap_scans_large_log_in_small_partitions(spark, folder):
    num_files = 4 * spark.sparkContext.defaultParallelism
    history = [
        make_revision(0, 3, 20.0, 10.0, f"user {user}") for user in range(NUM_USERS)
    ]
    log = BatchLog(folder / "log", schemas.WINDOW_METRICS, "window_start")
    log.append(
        make_df(spark, history, schemas.WINDOW_METRICS).repartition(num_files),
        "history",
    )
    partition_counts = []

    def select_baselines(revisions_df):
        partition_counts.append(revisions_df.rdd.getNumPartitions())
        return current_baselines(revisions_df)

    assert (
        CurrentBaselines(log, folder / "baselines", select_baselines).now().count()
        == NUM_USERS
    )
    assert min(partition_counts) >= num_files
