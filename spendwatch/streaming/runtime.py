"""Utilities to start, monitor and stop streaming queries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from spendwatch.functions.clock import MILLISECOND, to_microseconds
from spendwatch.session import (
    SHUFFLE_PARTITIONS,
    cached,
    session_settings,
    get_shuffle_partitions,
)
from spendwatch.settings import (
    ALLOWED_LATENESS,
    THRESHOLD,
    TRIGGER_INTERVAL,
    SlidingWindowSpec,
)
from spendwatch.sources.folders import PARQUET_SETTINGS, Folder

log = logging.getLogger(__name__)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Unless the session overrides these, keep state off-heap in RocksDB, use changelog checkpointing,
# and disable row count tracking, which would cost a lookup per write.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark drops late rows using the previous batch's watermark, so lateness would depend
# on whether a no-data micro-batch happened to run in between.
_SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

# Spark disables adaptive query execution for stateful queries, but foreachBatch jobs can use it.
# A batch is cached for only seconds, so compression is not worth the overhead.
_BATCH_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Spark's watermark starts at the Unix epoch and would treat all earlier timestamps as late, so
# event time is shifted forward by 2,000 calendar years for watermarking.
_WATERMARK_OFFSET = timedelta(days=730_485)

_STREAM_TAG_COLUMN = "_part"
_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class StreamSettings:
    """Streaming query configuration. Each query uses its own subfolder of ``checkpoints``.

    If ``trigger`` is ``None``, a query processes the available data and stops. ``expected_users``
    sizes the stateful scorer's state on its first start; overestimating has little cost.
    Set ``long_batches`` for a backlog or replay, where batches span many windows: a new query
    then stores panes rather than windows as its state. The results are the same.
    """

    checkpoints: Folder
    trigger: timedelta | None = TRIGGER_INTERVAL
    windows: SlidingWindowSpec = SlidingWindowSpec()
    lateness: timedelta = ALLOWED_LATENESS
    threshold: float = THRESHOLD
    expected_users: int = 1_000_000
    long_batches: bool = False


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's streaming API."""
    return f"{duration // MILLISECOND} milliseconds"


def get_watermark_offset(slide: timedelta) -> timedelta:
    """Return the watermark offset, rounded down to a multiple of ``slide`` to keep windows aligned."""
    return _WATERMARK_OFFSET // slide * slide


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_microseconds(offset))


def share_via_shuffle(stream: DataFrame, key: str) -> DataFrame:
    """Shuffle a stream so several branches of one query can reuse it without recomputation.

    Spark reuses an exchange across branches if the plans below it are identical. Packing the
    columns into a struct and unpacking it with a generator stops each branch's filters and column
    pruning from being pushed below the exchange.

    Rows from one input partition with the same ``key`` stay colocated, so partial aggregation by
    that key still combines them. A hot key stays spread over as many tasks as it came from.
    """
    packed = stream.select(
        struct("*").alias("_row"), spark_partition_id().alias("_task")
    )
    return packed.repartition(col("_row")[key], "_task").select(inline(array("_row")))


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a query."""

    rows: DataFrame
    query_id: str
    number: int

    @property
    def label(self) -> str:
        """The batch's identifier in a sink, stable across retries and unique across queries."""
        return f"{self.query_id}-{self.number:09d}"


def start_query(
    name: str,
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    settings: StreamSettings,
    *,
    output_mode: str = "update",
    idle_batches: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` per batch, with a checkpoint folder named ``name``.

    ``idle_batches`` enables no-data micro-batches when the watermark advances.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with session_settings(batch_df.sparkSession, _BATCH_CONF):
            process_batch(MicroBatch(batch_df, query_id, batch_id))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    if settings.trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_duration(settings.trigger))

    spark = stream.sparkSession
    query_conf = {
        **{
            key: spark.conf.get(key, None) or value
            for key, value in _STATE_STORE_DEFAULTS.items()
        },
        **_SINGLE_WATERMARK_CONF,
        **PARQUET_SETTINGS,
        SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(idle_batches).lower(),
    }
    with session_settings(spark, query_conf):
        return writer.start(checkpointLocation=(settings.checkpoints / name).path)


def start_union_query(
    name: str,
    streams: Sequence[DataFrame],
    process_batch: Callable[..., None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Union streams from one source into a single query, so their outputs cover the same input.

    ``process_batch`` is called for non-empty batches, with the `MicroBatch` followed by one
    DataFrame per stream. The DataFrames are cached and can be read repeatedly.
    """
    tagged = [
        stream.withColumn(_STREAM_TAG_COLUMN, lit(tag))
        for tag, stream in enumerate(streams)
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)

    def split_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            stream_dfs = [
                batch_df.where(col(_STREAM_TAG_COLUMN) == tag).select(*stream.columns)
                for tag, stream in enumerate(streams)
            ]
            if batch_df.count():
                process_batch(batch, *stream_dfs)

    return start_query(name, unioned, split_batch, settings)


class QueryGroup:
    """Streaming queries managed as a unit. Exiting a ``with`` block stops them all."""

    def __init__(
        self, *query_factories: Callable[[], StreamingQuery | QueryGroup]
    ) -> None:
        self.queries: list[StreamingQuery] = []
        with ExitStack() as on_failure:
            on_failure.callback(self.stop)
            for factory in query_factories:
                started = factory()
                self.queries += (
                    started.queries if isinstance(started, QueryGroup) else [started]
                )
            on_failure.pop_all()

    def __enter__(self) -> QueryGroup:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def drain(self) -> None:
        """Block until each query, in start order, has processed all available input."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self, until: Callable[[], bool] = lambda: False) -> None:
        """Block until all queries terminate or ``until`` returns true. Raise as soon as one fails."""
        while True:
            finished = not any(query.isActive for query in self.queries) or until()
            for query in self.queries:
                if error := query.exception():
                    raise error
            if finished:
                return
            time.sleep(_POLL_SECONDS)

    def feed(self, add_input: Callable[[], bool]) -> None:
        """Call ``add_input`` until it returns false, letting all queries process the input in between.

        Unlike `drain`, this does not wait for an extra trigger to confirm that no input remains.
        """

        def all_advanced() -> bool:
            return all(
                _get_last_nonempty_batch_id(query) > last_id
                for query, last_id in zip(self.queries, last_ids)
            )

        last_ids = list(map(_get_last_nonempty_batch_id, self.queries))
        while add_input():
            self.wait(all_advanced)
            last_ids = list(map(_get_last_nonempty_batch_id, self.queries))


def _get_last_nonempty_batch_id(query: StreamingQuery) -> int:
    return max(
        (batch.batchId for batch in query.recentProgress if batch.numInputRows),
        default=-1,
    )


def run_with_restarts(run: Callable[[], None], restarts: int) -> None:
    """Call ``run``, retrying up to ``restarts`` times if a streaming query fails."""
    for remaining in range(restarts, 0, -1):
        try:
            return run()
        except StreamingQueryException:
            log.warning("a query failed; restarting (%d restarts left)", remaining - 1)
    return run()
