"""DuckDB reference queries for the audit jobs."""

from spendwatch.plans.inputs_sql import (
    EVENTS,
    NOW,
    TOPIC_EVENTS,
    assign_batches,
    explode_windows,
    utc_date,
)

REVISIONS_BY_DATE = f"""
SELECT {utc_date("window_start")} AS utc_date, sum(revisions)::BIGINT AS row_count,
    count(*) AS window_count, max(revisions) AS max_revisions,
    sum(revisions - different)::BIGINT AS repeated_rows, count(*) FILTER (fell) AS reset_windows
FROM (
    SELECT window_start, count(*) AS revisions, bool_or(event_count < fullest_before) AS fell,
           count(DISTINCT (event_count, mean_amount, stddev_amount, max_amount)) AS different
    FROM (
        SELECT *, max(event_count) OVER (
            PARTITION BY user_id, window_start, window_end ORDER BY epoch_us(inserted_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fullest_before
        FROM window_metrics
    ) GROUP BY user_id, window_start, window_end
) GROUP BY 1
"""


def _table_health_sql(table_name: str, time_col: str) -> str:
    return f"""
    SELECT '{table_name}' AS table_name,
        CASE WHEN count(*) = 0 THEN 'empty'
             WHEN max(inserted_at) < {NOW} - INTERVAL 5 MINUTES THEN 'stale'
             ELSE 'ok' END AS status,
        max(inserted_at) AS last_write, max({time_col}) AS newest_time, count(*) AS row_count,
        count(*) FILTER ({time_col} < {NOW} - INTERVAL 168 HOURS) AS expired_rows
    FROM {table_name}
    """


HEALTH_BY_TABLE = f"""
{_table_health_sql("window_metrics", "window_start")} UNION ALL {_table_health_sql("anomalies", "event_time")}
"""

FLAG_DELAYS_BY_DATE = f"""
SELECT {utc_date("event_time")} AS utc_date, count(*) AS transaction_count,
    count(*) FILTER (delay <= 10) AS within_trigger, count(*) FILTER (delay <= 60) AS within_minute,
    count(*) FILTER (delay <= 3600) AS within_hour,
    avg(delay) AS mean_seconds, max(delay) AS max_seconds
FROM (
    SELECT event_time, min(epoch_us(inserted_at) - epoch_us(event_time)) / 1e6 AS delay
    FROM anomalies GROUP BY user_id, event_time, amount
) GROUP BY 1
"""

PARTITION_HEALTH = """
SELECT partition_id, count(*) AS message_count, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (step > 1) AS gap_count,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    count(DISTINCT msg_key) AS distinct_keys, max(key_count) AS top_key_count
FROM (
    SELECT *, count(msg_key) OVER (PARTITION BY partition_id, msg_key) AS key_count,
        msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS step
    FROM topic_messages
) GROUP BY partition_id
"""

_NUMBERED_EVENTS = f"(SELECT *, row_number() OVER () AS id FROM {assign_batches(EVENTS, 'received_at', 10)})"

DROPS_BY_WATERMARK_DELAY = f"""
WITH delays AS (SELECT unnest([0, 10, 30, 60, 120, 300, 600]) AS delay_seconds),
misses AS (
    SELECT delay_seconds, id,
           count(*) FILTER (epoch_us(window_end) <= epoch_us(high_water) - delay_seconds * 1000000)
           AS missed
    FROM {explode_windows(_NUMBERED_EVENTS)}, delays GROUP BY delay_seconds, id
)
SELECT delay_seconds, count(*) FILTER (missed = 0) AS complete_count,
    count(*) FILTER (missed BETWEEN 1 AND 29) AS partial_count,
    count(*) FILTER (missed = 30) AS lost_count, coalesce(sum(missed), 0)::BIGINT AS missed_windows
FROM delays LEFT JOIN misses USING (delay_seconds) GROUP BY delay_seconds
"""

LOAD_BY_TRIGGER = f"""
SELECT batch_start AS trigger_start, count(*) // 30 AS event_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT (user_id, window_end))
        FILTER (high_water IS NULL OR window_end > high_water - INTERVAL 1 MINUTE) AS metric_rows
FROM {explode_windows(assign_batches(TOPIC_EVENTS, "broker_time", 10))} GROUP BY batch_start
"""
