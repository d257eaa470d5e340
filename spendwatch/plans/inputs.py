"""Input helpers shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object

from spendwatch.operators.baselines import ClosedWindow
from spendwatch.operators.messages import decode, decoded_events
from spendwatch.operators.scoring import score_events
from spendwatch.operators.skew import find_heavy_users
from spendwatch.operators.validation import filter_valid_events
from spendwatch.schemas import RESULT_TABLES
from spendwatch.session import ensure_parallelism
from spendwatch.sources.database import DatabaseTable, open_database
from spendwatch.sources.datasets import Dataset


def read_archived_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid events from the transaction archive."""
    return filter_valid_events(Dataset(spark, data_dir).transactions())


def compute_closed_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived events with a ``z_score`` against the last complete five-minute window."""
    return score_events(
        read_archived_events(spark, data_dir), {"z_score": ClosedWindow()}
    )


def read_decoded_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the recorded topic.

    Ensures parallelism first, as parsing costs far more than Spark infers from the file sizes.
    """
    return decode(ensure_parallelism(Dataset(spark, data_dir).messages()))


def read_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid events from the recorded topic."""
    return decoded_events(read_decoded_topic(spark, data_dir))


def find_heavy_topic_users(spark: SparkSession, data_dir: str) -> list[str]:
    """Find the topic's heavy hitters, extracting only ``user_id`` to avoid a second full decode."""
    user_id = get_json_object(col("msg_value").cast("string"), "$.user_id")
    return find_heavy_users(
        Dataset(spark, data_dir).messages().select(user_id.alias("user_id"))
    )


@contextmanager
def loaded_database(
    spark: SparkSession, data_dir: str
) -> Iterator[list[DatabaseTable]]:
    """Yield both database result tables with the history in ``data_dir`` appended as one batch."""
    with open_database(spark) as database:
        tables = [
            database.table(name, *table_spec)
            for name, table_spec in RESULT_TABLES.items()
        ]
        for table in tables:
            table.create_if_missing()
            table.append(
                Dataset(spark, data_dir).table(table.name, table.schema), "history"
            )
        yield tables
