"""Build point-in-time responses for a log of read requests in a single batch."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from spendwatch import settings
from spendwatch.functions.clock import HOUR, MICROSECOND, interval_index, gap_exceeds
from spendwatch.functions.moments import alias_columns
from spendwatch.operators.ordered import top_n_per_group
from spendwatch.operators.serving import metrics_order, summary_figures
from spendwatch.operators.validation import filter_accepted
from spendwatch.schemas import METRIC_COLUMNS
from spendwatch.sources.folders import materialize

# Sentinel bucket for rows timestamped over an hour after insertion. Never matches a real hour.
_MIN_SORT_KEY = -(2**62)
_MICROS_PER_MINUTE = 60_000_000


def _out_of_range_reason(column_name: str, bounds: settings.ParameterBounds) -> Column:
    return when(
        ~col(column_name).between(bounds.least, bounds.most),
        f"{bounds.name}_out_of_range",
    )


def validate_metrics_requests(requests: DataFrame) -> DataFrame:
    """Return metrics requests with defaults applied and a ``reason`` on rejected ones."""
    lookback_bounds = settings.PAGE_LOOKBACK
    limit_bounds = settings.METRICS_LIMIT
    with_defaults = requests.where(col("endpoint") == "metrics").fillna(
        {
            "lookback_minutes": lookback_bounds.default,
            "row_limit": limit_bounds.default,
            "user_id": "",
        }
    )
    reason = coalesce(
        _out_of_range_reason("lookback_minutes", lookback_bounds),
        _out_of_range_reason("row_limit", limit_bounds),
    )
    return with_defaults.withColumn("reason", reason)


def validate_summary_requests(requests: DataFrame) -> DataFrame:
    """Return summary requests with the default lookback and a ``reason`` on rejected ones."""
    lookback_bounds = settings.SUMMARY_LOOKBACK
    with_defaults = requests.where(col("endpoint") == "summary").fillna(
        {"lookback_minutes": lookback_bounds.default}
    )
    return with_defaults.withColumn(
        "reason", _out_of_range_reason("lookback_minutes", lookback_bounds)
    )


def _lookback_start() -> Column:
    lookback_micros = col("lookback_minutes").cast("long") * _MICROS_PER_MINUTE
    return timestamp_micros(unix_micros("requested_at") - lookback_micros)


def get_earliest_lookback_start(requests: DataFrame) -> datetime | None:
    """Return the earliest lookback start of any accepted request. Older rows need not be read."""
    (start_micros,) = (
        filter_accepted(requests).agg(unix_micros(F.min(_lookback_start()))).first()
    )
    return (
        None
        if start_micros is None
        else datetime.fromtimestamp(0, UTC) + start_micros * MICROSECOND
    )


def _join_visible_rows(
    requests: DataFrame, df: DataFrame, time_col: str, *join_keys: str
) -> DataFrame:
    """Join each request to the rows within its lookback that were inserted by request time.

    The range join is rewritten as an equi-join on hourly buckets. Each row has one bucket, and each
    request is exploded into the buckets it can match (at most 27).
    """
    lookback_start = _lookback_start()
    hour_buckets = sequence(
        interval_index(lookback_start, HOUR), interval_index("requested_at", HOUR) + 1
    )
    exploded_requests = requests.withColumn("_since", lookback_start).withColumn(
        "_slot", explode(array_append(hour_buckets, _MIN_SORT_KEY))
    )
    bucket = when(gap_exceeds("inserted_at", time_col, HOUR), _MIN_SORT_KEY).otherwise(
        interval_index(time_col, HOUR)
    )
    return (
        df.withColumn("_slot", bucket)
        .join(exploded_requests, ["_slot", *join_keys])
        .where(
            (col("inserted_at") <= col("requested_at"))
            & (col(time_col) >= col("_since"))
        )
    )


def build_summary_responses(requests: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Build one summary per request from `validate_summary_requests`.

    Rejected requests have null statistics.
    """
    accepted_requests = filter_accepted(requests).select(
        "request_id", "requested_at", "lookback_minutes"
    )
    visible_anomalies = _join_visible_rows(accepted_requests, anomalies, "event_time")
    summary_stats = visible_anomalies.groupBy("request_id").agg(
        *alias_columns(summary_figures())
    )
    is_accepted = col("reason").isNull()
    count_columns = {
        name: when(is_accepted, coalesce(name, lit(0)))
        for name in ("total_anomalies", "distinct_users")
    }
    return requests.join(summary_stats, "request_id", "left").select(
        "request_id",
        is_accepted.alias("accepted"),
        *alias_columns(count_columns),
        "avg_z_score",
        "max_z_score",
    )


def build_page_responses(requests: DataFrame, metrics_log: DataFrame) -> DataFrame:
    """Build a page per accepted request from `validate_metrics_requests`, ranked by ``row_rank``.

    A request may match much of the log yet return only a few hundred rows. Row *counts* are
    therefore used first to find the window starts that fill each page, and only those rows are read.
    """
    accepted_requests = (
        filter_accepted(requests).withColumnRenamed("user_id", "scope").drop("endpoint")
    )
    scoped_metrics = metrics_log.withColumn(
        "scope", explode(array_distinct(array(lit(""), "user_id")))
    )
    # Spark pushes the semi-join below the aggregation if the requests are small enough to broadcast.
    row_counts = (
        scoped_metrics.groupBy("scope", "window_start", "inserted_at")
        .agg(count("*").alias("rows"))
        .join(accepted_requests, "scope", "left_semi")
    )
    newest_first = Window.partitionBy("request_id").orderBy(desc("window_start"))
    page_windows = (
        _join_visible_rows(accepted_requests, row_counts, "window_start", "scope")
        .groupBy("request_id", "requested_at", "row_limit", "scope", "window_start")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("rows_before", F.sum("rows").over(newest_first) - col("rows"))
        .where(col("rows_before") < col("row_limit"))
    )
    candidates = scoped_metrics.join(
        materialize(page_windows), ["scope", "window_start"]
    ).where(col("inserted_at") <= col("requested_at"))
    remaining_limit = col("row_limit") - col("rows_before")
    pages = top_n_per_group(
        candidates, ["request_id", "window_start"], metrics_order(), remaining_limit
    )
    row_rank = (col("rows_before") + col("position")).cast("int")
    return pages.select("request_id", row_rank.alias("row_rank"), *METRIC_COLUMNS)
