"""DuckDB SQL reference queries for the streaming jobs."""

from spendwatch.plans import inputs_sql as sql
from spendwatch.plans.detection_sql import NEWEST_WINDOW_FLAGS
from spendwatch.plans.inputs_sql import (
    EVENTS,
    STATISTICS,
    TOPIC_EVENTS,
    assign_batches,
    explode_windows,
)

_FLAG_COLUMNS = f"partition_id, msg_offset, {sql.ANOMALY_COLUMNS}"
_QUARTER_HOUR_BATCHES = assign_batches(TOPIC_EVENTS, "broker_time", 900)
_IS_OPEN = (
    "(high_water IS NULL OR epoch_us(window_end) > epoch_us(high_water) - 60000000)"
)

REVISION_LOG = f"""
SELECT batch_start, window_start, window_end, user_id,
    count(*) OVER so_far AS event_count, avg(amount) OVER so_far AS mean_amount,
    {sql.sample_stddev(over="OVER so_far")} AS stddev_amount, max(amount) OVER so_far AS max_amount
FROM {explode_windows(_QUARTER_HOUR_BATCHES)} WHERE {_IS_OPEN}
WINDOW so_far AS (PARTITION BY user_id, window_start ORDER BY batch_start)
QUALIFY row_number() OVER (PARTITION BY user_id, window_start, batch_start) = 1
"""

REVISIONS_BY_BATCH_AND_USER = f"""
SELECT batch_start, user_id, count(*) AS revision_count, sum(event_count)::BIGINT AS event_count_sum
FROM ({REVISION_LOG}) GROUP BY batch_start, user_id
"""

ENGINE_FLAGS = f"""
WITH events AS MATERIALIZED (SELECT * FROM {_QUARTER_HOUR_BATCHES}),
baselines AS (
    SELECT b.user_id, b.batch_start, mean_amount AS window_mean, stddev_amount AS window_stddev
    FROM (SELECT DISTINCT user_id, batch_start FROM events) b
    JOIN ({REVISION_LOG}) r ON r.user_id = b.user_id AND r.batch_start < b.batch_start
    QUALIFY row_number() OVER (PARTITION BY b.user_id, b.batch_start
                               ORDER BY window_end DESC, r.batch_start DESC) = 1
)
SELECT {_FLAG_COLUMNS}
FROM (SELECT *, {sql.z_score()} AS z_score FROM events JOIN baselines USING (user_id, batch_start))
WHERE {sql.is_flagged()}
"""

LAST_REVISIONS = f"""
SELECT window_start, window_end, user_id, {STATISTICS}
FROM {explode_windows(TOPIC_EVENTS)} GROUP BY 1, 2, 3
"""

FLAGS_BY_EVERY_REVISION = f"""
SELECT {_FLAG_COLUMNS} FROM (
    SELECT *, mean_amount AS window_mean, stddev_amount AS window_stddev, {sql.z_score()} AS z_score
    FROM {TOPIC_EVENTS} JOIN {sql.NEWEST_WINDOW_ROWS} USING (user_id)
) WHERE {sql.is_flagged()}
"""

CLOSED_WINDOWS = f"""
SELECT window_start, window_end, user_id, {STATISTICS}
FROM {explode_windows(assign_batches(EVENTS, "received_at", 86_400))}
WHERE {_IS_OPEN} AND window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM {EVENTS})
GROUP BY 1, 2, 3
"""

RECENT_BASELINE_SCORES = f"""
SELECT user_id, event_time, amount, window_mean, window_stddev, z_score, {sql.is_flagged()} AS flagged
FROM {sql.with_z_score(sql.NEWEST_WINDOW, extra="max(pane) OVER baseline AS baseline_pane")}
WHERE (pane - baseline_pane) * 10 <= 7 * 86400
"""

_ON_TIME_EVENTS = f"""(
    SELECT * FROM {_QUARTER_HOUR_BATCHES}
    WHERE high_water IS NULL
        OR epoch_us(event_time) > epoch_us(high_water) // 1000 * 1000 - 60000000
)"""

ON_TIME_CLOSED_WINDOW_FLAGS = f"""
SELECT {_FLAG_COLUMNS} FROM {sql.with_z_score(sql.CLOSED_WINDOW, _ON_TIME_EVENTS)} WHERE {sql.is_flagged()}
"""

UNIQUE_TRANSACTIONS = f"""
SELECT user_id, event_time, amount, min(broker_time) AS first_broker_time
FROM {TOPIC_EVENTS} WHERE broker_time <= event_time + INTERVAL 10 MINUTES GROUP BY 1, 2, 3
"""

BASELINE_BY_USER = f"""
SELECT user_id, window_end, event_count::BIGINT AS event_count, mean_amount, stddev_amount,
       inserted_at
FROM {sql.CURRENT_BASELINES}
"""

SUMMARY_BY_MINUTE = f"""
SELECT {sql.floor_time("event_time", 60)} AS minute_start, {sql.SUMMARY_AGGREGATES}
FROM anomalies GROUP BY 1
"""

LAST_DAY_SUMMARY = f"""
SELECT {sql.SUMMARY_AGGREGATES} FROM ({NEWEST_WINDOW_FLAGS}) WHERE event_time >= {sql.HOLDOUT_START}
"""

MESSAGE_OUTCOMES = f"""
WITH last AS (
    SELECT epoch_us(max(event_time)) // 1000 * 1000 - 60000000 AS mark FROM {TOPIC_EVENTS}
),
judged AS (
    SELECT partition_id, msg_offset, z_score, CASE
        WHEN pane * {sql.PANE_MICROS} > (FROM last) THEN 'waiting'
        WHEN z_score IS NULL THEN 'no_baseline'
        WHEN {sql.is_flagged()} THEN 'flagged' ELSE 'normal' END AS verdict
    FROM {sql.with_z_score(sql.CLOSED_WINDOW, _ON_TIME_EVENTS)}
)
SELECT partition_id, msg_offset,
    coalesce(verdict, CASE WHEN pane IS NULL THEN 'invalid' ELSE 'late' END) AS outcome,
    CASE WHEN verdict <> 'waiting' THEN z_score END AS z_score
FROM topic_messages LEFT JOIN {TOPIC_EVENTS} USING (partition_id, msg_offset)
LEFT JOIN judged USING (partition_id, msg_offset)
"""


def _flags_against(metrics_log: str, events: str) -> str:
    return f"""
    SELECT event_time, user_id FROM {events} JOIN (
        SELECT * FROM {metrics_log} m
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {sql.BASELINE_ORDER}) = 1
    ) USING (user_id) WHERE {sql.is_flagged(sql.z_score("mean_amount", "stddev_amount"))}"""


_MIDNIGHT = "TIMESTAMPTZ '2024-03-11 00:00:00+00'"
_RETENTION_CUTOFF = "TIMESTAMPTZ '2024-03-04 00:00:00+00'"

ROWS_AFTER_EXPIRY_AND_RESUMING = f"""
WITH events AS MATERIALIZED (SELECT *, broker_time >= {_MIDNIGHT} AS later FROM {TOPIC_EVENTS}),
first_events AS (FROM events WHERE NOT later),
kept AS (
    FROM (
        FROM window_metrics UNION ALL BY NAME
        SELECT window_start, window_end, user_id, {STATISTICS},
            'infinity'::TIMESTAMPTZ AS inserted_at
        FROM {explode_windows("first_events")} GROUP BY 1, 2, 3
    ) WHERE window_start >= {_RETENTION_CUTOFF}
),
metrics AS (
    SELECT window_start, user_id FROM kept UNION ALL
    SELECT DISTINCT window_start, user_id FROM {explode_windows("events")} WHERE later AND
        coalesce(window_end > (SELECT max(event_time) FROM first_events) - INTERVAL 1 MINUTE, true)
),
flags AS (
    FROM (
        SELECT event_time, user_id FROM anomalies
        UNION ALL {_flags_against("window_metrics", "first_events")}
    ) WHERE event_time >= {_RETENTION_CUTOFF}
    UNION ALL {_flags_against("kept", "(FROM events WHERE later)")}
)
SELECT table_name, {sql.utc_date("moment")} AS utc_date,
    count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM (
    SELECT 'window_metrics', * FROM metrics UNION ALL SELECT 'anomalies', * FROM flags
) stored (table_name, moment, user_id) GROUP BY 1, 2
"""
