"""DuckDB SQL reference queries for the maintenance jobs."""

from spendwatch.plans import inputs_sql as sql
from spendwatch.plans.detection_sql import NEWEST_WINDOW_FLAGS
from spendwatch.plans.inputs_sql import (
    CURRENT_REVISIONS,
    STATISTICS,
    explode_windows,
    utc_date,
)

_STORED_ROWS = """(
    SELECT 'window_metrics' AS table_name, window_start AS moment, user_id FROM window_metrics
    UNION ALL SELECT 'anomalies', event_time, user_id FROM anomalies
)"""

ROWS_BY_TABLE_AND_DATE = f"""
SELECT table_name, {utc_date("moment")} AS utc_date, count(*) AS row_count,
       count(DISTINCT user_id) AS user_count, min(moment) AS first_time, max(moment) AS last_time
FROM {_STORED_ROWS} GROUP BY 1, 2
"""

_CUTOFF = f"{sql.NOW} - INTERVAL 168 HOURS"

ROWS_AFTER_RETENTION = f"""
SELECT table_name, {utc_date("moment")} AS utc_date, count(*) AS rows_before,
    count(*) FILTER ({sql.floor_time("moment", 86_400)} + INTERVAL 24 HOURS > {_CUTOFF})
        AS rows_stored,
    count(*) FILTER (moment >= {_CUTOFF}) AS rows_visible
FROM {_STORED_ROWS} GROUP BY 1, 2
"""

STORED_ROWS_BY_USER = """
SELECT user_id, coalesce(metric_rows, 0) AS metric_rows, latest_window_end,
       coalesce(anomaly_rows, 0) AS anomaly_rows, max_z_score, longest_device_id
FROM (
    SELECT user_id, count(*) AS metric_rows, max(window_end) AS latest_window_end
    FROM window_metrics GROUP BY user_id
) FULL JOIN (
    SELECT user_id, count(*) AS anomaly_rows, max(z_score) AS max_z_score,
           max(length(device_id))::INT AS longest_device_id
    FROM anomalies GROUP BY user_id
) USING (user_id)
"""

BACKFILLED_ROWS_BY_DATE = f"""
SELECT utc_date, coalesce(metric_rows, 0) AS metric_rows, coalesce(events, 0) AS event_count_sum,
       coalesce(anomaly_rows, 0) AS anomaly_rows, coalesce(flagged_users, 0) AS flagged_users
FROM (
    SELECT {utc_date("window_start")} AS utc_date,
           count(DISTINCT (user_id, window_start)) AS metric_rows, count(*) AS events
    FROM {explode_windows(sql.EVENTS)} GROUP BY 1
) FULL JOIN (
    SELECT {utc_date("event_time")} AS utc_date, count(*) AS anomaly_rows,
           count(DISTINCT user_id) AS flagged_users
    FROM ({NEWEST_WINDOW_FLAGS}) GROUP BY 1
) USING (utc_date)
"""

COMPACTED_METRICS = f"""
SELECT {sql.METRIC_COLUMNS}, inserted_at, revision_count FROM {CURRENT_REVISIONS}
"""

FIRST_FLAGS = f"""
SELECT {sql.ANOMALY_COLUMNS}, inserted_at,
       count(*) OVER (PARTITION BY user_id, event_time, amount) AS flag_count
FROM anomalies
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_time, amount
    ORDER BY inserted_at, abs(z_score) DESC, z_score, window_mean, window_stddev,
             location NULLS FIRST, device_id NULLS FIRST) = 1
"""

_NON_OVERLAPPING_WINDOWS = f"""(
    SELECT *, {sql.floor_time("window_start", 3600)} AS hour_start FROM {CURRENT_REVISIONS}
    WHERE epoch_us(window_start) % 300000000 = 0 AND window_end = window_start + INTERVAL 5 MINUTES
)"""

HOURLY_STATISTICS = sql.pool_statistics(_NON_OVERLAPPING_WINDOWS, "user_id, hour_start")

_STORED_AND_NEW_WINDOWS = f"""(
    SELECT {sql.METRIC_COLUMNS}, true AS is_stored FROM {CURRENT_REVISIONS}
    UNION ALL
    SELECT window_start, window_end, user_id, 1, amount, NULL, amount, false
    FROM {explode_windows(sql.TOPIC_EVENTS)}
)"""
_MERGE_ACTION = (
    "CASE WHEN bool_or(is_stored) THEN 'update' ELSE 'insert' END AS merge_action"
)

MERGED_WINDOWS = f"""
{sql.pool_statistics(_STORED_AND_NEW_WINDOWS, "window_start, window_end, user_id", _MERGE_ACTION)}
HAVING NOT bool_and(is_stored)
"""

REPAIRED_WINDOWS = f"""
SELECT window_start, window_end, user_id, {STATISTICS},
       count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 60000000) AS late_count
FROM {explode_windows(sql.EVENTS)} GROUP BY 1, 2, 3 HAVING late_count > 0
"""

FLAG_CHANGES_BY_LOAD = f"""
WITH events AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, {sql.utc_date("received_at")} AS own_load
    FROM {sql.EVENTS}
),
scores AS (
    SELECT *, lag(z_after) OVER (PARTITION BY id ORDER BY load_date) AS z_before FROM (
        SELECT *, bool_or(own_load = load_date) OVER baseline AS fresh,
            {sql.z_score("avg(amount) OVER baseline", sql.sample_stddev(over="OVER baseline"))}
            AS z_after
        FROM events JOIN (SELECT DISTINCT own_load AS load_date FROM events)
        ON own_load <= load_date
        WINDOW baseline AS (PARTITION BY load_date, user_id {sql.NEWEST_WINDOW})
    )
)
SELECT load_date, CASE WHEN own_load = load_date THEN 'new'
                       WHEN NOT {sql.is_flagged("z_before")} THEN 'raised'
                       WHEN NOT {sql.is_flagged("z_after")} THEN 'withdrawn'
                       WHEN fresh THEN 'rescored' END AS flag_change,
    user_id, event_time, amount, z_before, z_after
FROM scores
WHERE ({sql.is_flagged("z_before")} OR {sql.is_flagged("z_after")}) AND flag_change IS NOT NULL
"""
