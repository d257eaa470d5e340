"""DuckDB reference queries for the detection jobs."""

from spendwatch.plans import inputs_sql as sql
from spendwatch.plans.inputs_sql import (
    ANOMALY_COLUMNS,
    is_flagged,
    with_z_score,
    with_named_scores,
)

NEWEST_WINDOW_FLAGS = f"SELECT {ANOMALY_COLUMNS} FROM {with_z_score(sql.NEWEST_WINDOW)} WHERE {is_flagged()}"

CLOSED_WINDOW_FLAGS = f"SELECT {ANOMALY_COLUMNS} FROM {with_z_score(sql.CLOSED_WINDOW)} WHERE {is_flagged()}"

TUMBLING_WINDOW_FLAGS = f"""
SELECT {ANOMALY_COLUMNS} FROM {with_z_score(sql.TUMBLING_WINDOW)} WHERE {is_flagged()}
"""

TRAILING_WINDOW_FLAGS = f"""
SELECT {ANOMALY_COLUMNS}, baseline_count FROM {with_z_score(sql.TRAILING_WINDOW)} WHERE {is_flagged()}
"""

_LOG_EVENTS = f"""(
    SELECT * REPLACE (ln(amount) AS amount), amount AS paid FROM {sql.EVENTS} WHERE amount > 0
)"""

LOG_SCALE_FLAGS = f"""
SELECT user_id, event_time, paid AS amount, z_score, exp(window_mean) AS usual_amount,
       location, device_id
FROM {with_z_score(sql.CLOSED_WINDOW, _LOG_EVENTS)} WHERE {is_flagged()}
"""

FIXED_AMOUNT_FLAGS = f"""
SELECT event_time, user_id, amount, location, device_id FROM {sql.EVENTS} WHERE amount > 500
"""

_SPARSE_EVENTS = f"""(
    SELECT event_id, user_id, ts, value AS amount, {sql.interval_index("ts", 12 * 3600)} AS pane
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
)"""

SPARSE_EVENT_FLAGS = f"""
SELECT event_id, user_id, ts, amount, z_score, window_mean, window_stddev
FROM {with_z_score(sql.NEWEST_WINDOW, _SPARSE_EVENTS)} WHERE {is_flagged()}
"""

ORDER_SENSITIVE_FLAGS = f"""
SELECT user_id, event_time, amount, z_before, z_after,
    CASE WHEN NOT {is_flagged("z_after")} THEN 'before'
         WHEN NOT {is_flagged("z_before")} THEN 'after' ELSE 'both' END AS flagged_when
FROM {with_named_scores(z_before=sql.NEWEST_WINDOW, z_after=sql.OWN_PANE)}
WHERE {is_flagged("z_before")} OR {is_flagged("z_after")}
"""

POLICY_DISAGREEMENTS = f"""
SELECT user_id, event_time, amount, z_newest, z_closed,
    CASE WHEN {is_flagged("z_newest")} THEN 'newest_window' ELSE 'closed_window' END AS flagged_by
FROM {with_named_scores(z_newest=sql.NEWEST_WINDOW, z_closed=sql.CLOSED_WINDOW)}
WHERE {is_flagged("z_newest")} <> {is_flagged("z_closed")}
"""
