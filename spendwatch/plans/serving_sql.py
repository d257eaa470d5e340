"""DuckDB SQL reference queries for the serving jobs."""

from spendwatch.plans.inputs_sql import (
    ANOMALY_COLUMNS,
    CURRENT_REVISIONS,
    METRIC_COLUMNS,
    NOW,
    SUMMARY_AGGREGATES,
)

_METRICS_ORDER = """window_start DESC, user_id, window_end, event_count, mean_amount,
    stddev_amount NULLS FIRST, max_amount NULLS FIRST"""

METRICS_PAGE = f"""
SELECT {METRIC_COLUMNS} FROM window_metrics WHERE window_start >= {NOW} - INTERVAL 15 MINUTES
ORDER BY {_METRICS_ORDER} LIMIT 500
"""

USER_METRICS_PAGE = f"""
SELECT {METRIC_COLUMNS} FROM window_metrics
WHERE window_start >= {NOW} - INTERVAL 1440 MINUTES AND user_id = 'user_0000'
ORDER BY {_METRICS_ORDER} LIMIT 5000
"""

ANOMALIES_PAGE = f"""
SELECT {ANOMALY_COLUMNS} FROM anomalies WHERE event_time >= {NOW} - INTERVAL 15 MINUTES
ORDER BY event_time DESC, user_id, amount, z_score, window_mean, window_stddev,
         location NULLS FIRST, device_id NULLS FIRST
LIMIT 200
"""

SUMMARY = f"SELECT {SUMMARY_AGGREGATES} FROM anomalies WHERE event_time >= {NOW} - INTERVAL 60 MINUTES"

HEADLINE_METRICS = f"""
SELECT count(*) AS total_anomalies, count(DISTINCT user_id) AS distinct_users,
    coalesce(round(avg(z_score), 2), 0) AS avg_z_score,
    coalesce(round(max(z_score), 2), 0) AS max_z_score,
    coalesce(round(avg(abs(z_score)), 2), 0) AS avg_abs_z,
    coalesce(round(max(abs(z_score)), 2), 0) AS max_abs_z
FROM anomalies WHERE event_time >= {NOW} - INTERVAL 15 MINUTES
"""

DASHBOARD_PANELS = f"""
SELECT 'trend' AS panel, window_start AS point_time, avg(mean_amount) AS amount,
       sum(event_count)::BIGINT AS event_count
FROM (
    SELECT * FROM window_metrics WHERE window_start >= {NOW} - INTERVAL 15 MINUTES
    ORDER BY window_start DESC, user_id, event_count, mean_amount LIMIT 500
) GROUP BY window_start
UNION ALL BY NAME (
    SELECT 'feed' AS panel, event_time AS point_time, amount, user_id, z_score, window_mean,
           location, device_id
    FROM anomalies WHERE event_time >= {NOW} - INTERVAL 15 MINUTES
    ORDER BY event_time DESC, user_id, amount, z_score, window_mean,
             location NULLS FIRST, device_id NULLS FIRST
    LIMIT 200
)
"""

TREND = f"""
SELECT window_start, count(DISTINCT user_id) AS user_count,
    sum(w.event_count)::BIGINT AS event_count,
    avg(w.mean_amount) AS mean_amount,
    sum(w.event_count * w.mean_amount) / nullif(sum(w.event_count), 0) AS weighted_mean_amount
FROM {CURRENT_REVISIONS} w GROUP BY window_start ORDER BY window_start
"""

TREND_WITH_FLAGS = f"""
WITH line AS (
    SELECT 'mean_amount' AS series, window_start AS point_time, avg(mean_amount) AS amount
    FROM {CURRENT_REVISIONS} WHERE window_start >= {NOW} - INTERVAL 120 MINUTES
    GROUP BY window_start
)
SELECT * FROM line
UNION ALL
SELECT 'anomaly', event_time, amount FROM anomalies
WHERE event_time >= {NOW} - INTERVAL 120 MINUTES AND EXISTS (SELECT * FROM line)
"""

PAGES_BY_REQUEST = f"""
WITH calls AS (
    SELECT request_id, requested_at, nullif(user_id, '') AS wanted_user,
           coalesce(lookback_minutes, 15) AS lookback, coalesce(row_limit, 500) AS page_size
    FROM read_requests WHERE endpoint = 'metrics'
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY {_METRICS_ORDER})::INT AS row_rank,
    {METRIC_COLUMNS}
FROM calls JOIN window_metrics
  ON inserted_at <= requested_at AND window_start >= requested_at - to_minutes(lookback)
WHERE lookback BETWEEN 1 AND 1440 AND page_size BETWEEN 1 AND 5000
  AND (wanted_user IS NULL OR wanted_user = user_id)
QUALIFY row_rank <= page_size
"""

SUMMARIES_BY_REQUEST = f"""
WITH calls AS (
    SELECT request_id, requested_at, coalesce(lookback_minutes, 60) AS lookback,
           lookback BETWEEN 1 AND 1440 AS accepted
    FROM read_requests WHERE endpoint = 'summary'
)
SELECT request_id, accepted, {SUMMARY_AGGREGATES}
FROM calls LEFT JOIN anomalies
  ON inserted_at <= requested_at AND event_time >= requested_at - to_minutes(lookback)
WHERE accepted GROUP BY request_id, accepted
UNION ALL BY NAME
SELECT request_id, accepted FROM calls WHERE NOT accepted
"""

ENDPOINT_RESPONSES = f"""
SELECT 'metrics' AS endpoint, window_start AS row_time, user_id, * EXCLUDE (window_start, user_id)
FROM ({METRICS_PAGE})
UNION ALL BY NAME
SELECT 'anomalies' AS endpoint, * RENAME (event_time AS row_time) FROM ({ANOMALIES_PAGE})
UNION ALL BY NAME
SELECT 'summary' AS endpoint, * FROM ({SUMMARY})
"""
