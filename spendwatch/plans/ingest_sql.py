"""DuckDB reference queries for the ingest jobs."""

from spendwatch.plans.inputs_sql import DECODED_MESSAGES

DECODED_TRANSACTIONS = f"""
SELECT partition_id, msg_offset, user_id, timestamp_text, amount, location, device_id,
       injected_anomaly, event_time
FROM {DECODED_MESSAGES}
"""

REJECTED_MESSAGES = f"""
SELECT * FROM (
    SELECT partition_id, msg_offset,
        CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
             WHEN NOT is_object THEN 'malformed'
             WHEN user_id IS NULL THEN 'no_user'
             WHEN event_time IS NULL THEN 'bad_time'
             WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_amount' END AS reason,
        coalesce(octet_length(msg_value), 0) AS payload_bytes
    FROM {DECODED_MESSAGES}
) WHERE reason IS NOT NULL
"""

FIELD_USAGE = """
WITH objects AS MATERIALIZED (
    SELECT row_number() OVER () AS message, broker_time, try(decode(msg_value)) AS body
    FROM topic_messages WHERE try(json_type(body)) = 'OBJECT'
),
declared (field_name, wanted) AS (
    VALUES ('user_id', 'string'), ('timestamp', 'string'), ('amount', 'number'),
           ('location', 'string'), ('device_id', 'string'), ('injected_anomaly', 'boolean')
),
fields AS (
    SELECT broker_time, field_name, arg_max(kind, place) AS json_type FROM (
        SELECT message, broker_time, field_name, 'missing' AS kind, -1 AS place
        FROM objects, declared
        UNION ALL
        SELECT message, broker_time, key, CASE
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number' ELSE lower(type) END, id
        FROM objects, json_each(body)
    ) GROUP BY message, broker_time, field_name
)
SELECT field_name, json_type, CASE WHEN wanted IS NULL THEN 'unknown'
                                   WHEN json_type IN ('null', 'missing') THEN 'absent'
                                   WHEN json_type <> wanted THEN 'mistyped' ELSE 'ok' END AS status,
    count(*) AS message_count, min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM fields LEFT JOIN declared USING (field_name) GROUP BY 1, 2, 3
"""
