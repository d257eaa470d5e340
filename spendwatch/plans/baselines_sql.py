"""DuckDB reference queries for the stored-baseline jobs."""

from spendwatch.plans import inputs_sql as sql

NEWEST_WINDOW_REVISIONS = f"""
SELECT user_id, window_end AS latest_window_end, event_count::BIGINT AS event_count,
       mean_amount, stddev_amount
FROM {sql.NEWEST_WINDOW_ROWS}
"""

_SCORE = sql.z_score("mean_amount", "stddev_amount")

_SCORED = f"""(
    SELECT *, {_SCORE} AS z_score
    FROM {sql.TOPIC_EVENTS} LEFT JOIN {sql.CURRENT_BASELINES} USING (user_id)
)"""

STORED_BASELINE_SCORES = f"""
SELECT partition_id, msg_offset, user_id, event_time, amount, mean_amount AS window_mean,
       stddev_amount AS window_stddev, z_score, {sql.is_flagged()} AS flagged
FROM {_SCORED} WHERE window_end IS NOT NULL
"""

COVERAGE_BY_STATUS = f"""
SELECT CASE WHEN window_end IS NULL THEN 'missing'
            WHEN event_time > window_end + INTERVAL 24 HOURS THEN 'stale'
            WHEN stddev_amount IS NULL OR stddev_amount <= 0 THEN 'flat'
            ELSE 'usable' END AS status,
    count(*) AS event_count, count(DISTINCT user_id) AS user_count,
    count(*) FILTER ({sql.is_flagged()}) AS flagged_count
FROM {_SCORED} GROUP BY 1
"""

RESCORED_FLAGS = f"""
SELECT a.user_id, event_time, amount, a.inserted_at, z_score, window_end AS baseline_window_end,
    {_SCORE} AS new_z_score,
    CASE WHEN window_end IS NULL THEN 'no_baseline'
         WHEN {sql.is_flagged(_SCORE)} THEN 'confirmed' ELSE 'cleared' END AS verdict
FROM (SELECT *, row_number() OVER () AS flag FROM anomalies) a
LEFT JOIN window_metrics m ON m.user_id = a.user_id AND m.inserted_at <= a.inserted_at
QUALIFY row_number() OVER (PARTITION BY flag ORDER BY {sql.BASELINE_ORDER}) = 1
"""
