"""DuckDB SQL reference queries for the statistics jobs."""

from spendwatch.plans.inputs_sql import (
    STATISTICS,
    floor_time,
    explode_windows,
    interval_index,
)

_EVENTS_WITH_PANE = f"""(
    SELECT user_id, event_time, {interval_index("event_time", 10)} AS pane,
           CASE WHEN isfinite(amount) THEN amount END AS amount
    FROM transactions WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)"""

SLIDING_STATISTICS = f"""
SELECT window_start, window_end, user_id, {STATISTICS} FROM {explode_windows(_EVENTS_WITH_PANE)} GROUP BY 1, 2, 3
"""

TUMBLING_STATISTICS = f"""
SELECT {floor_time("event_time", 300)} AS window_start,
       {floor_time("event_time", 300)} + INTERVAL 5 MINUTES AS window_end, user_id, {STATISTICS}
FROM {_EVENTS_WITH_PANE} GROUP BY 1, 2, 3
"""
