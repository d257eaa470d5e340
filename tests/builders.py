"""Test data builders. All users, devices and payments are synthetic.

Times are given in seconds after `ORIGIN`.
"""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from spendwatch import schemas

ORIGIN = datetime(2024, 1, 1, tzinfo=UTC)
DAY_SECONDS = 86_400


def timestamp_at(seconds):
    return None if seconds is None else ORIGIN + timedelta(seconds=seconds)


def seconds_since_origin(timestamp):
    return (timestamp - ORIGIN).total_seconds()


def make_arrow_table(rows, schema):
    """Build an Arrow table from dictionaries. Missing fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_df(spark, rows, schema=schemas.TRANSACTIONS):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_payment(second, amount, user="a", **fields):
    timestamp = timestamp_at(second)
    return {
        "user_id": user,
        "event_time": timestamp,
        "amount": amount,
        "received_at": timestamp,
    } | fields


def make_payload(second, amount, user="a", **fields):
    body = {
        "user_id": user,
        "timestamp": timestamp_at(second).isoformat(),
        "amount": amount,
    }
    return json.dumps(body | fields).encode()


def make_raw_message(value, arrived=0, offset=0, partition=0, key=None):
    position = {"partition_id": partition, "msg_offset": offset}
    return {
        "msg_key": key,
        "msg_value": value,
        "broker_time": timestamp_at(arrived),
    } | position


def make_message(second, amount, user="a", arrived=None):
    return make_raw_message(
        make_payload(second, amount, user), second if arrived is None else arrived
    )


def make_revision(start, count, mean, stddev=None, user="a", written=0):
    return {
        "window_start": timestamp_at(start),
        "window_end": timestamp_at(start + 300),
        "user_id": user,
        "event_count": count,
        "mean_amount": mean,
        "stddev_amount": stddev,
        "max_amount": mean,
        "inserted_at": timestamp_at(written),
    }


def make_flag(second, user, z_score, amount=100.0, written=None):
    return {
        "event_time": timestamp_at(second),
        "user_id": user,
        "amount": amount,
        "z_score": z_score,
        "window_mean": 10.0,
        "window_stddev": 1.0,
        "inserted_at": timestamp_at(second if written is None else written),
    }


def generate_payments(rng, count, users, seconds, outlier_rate=0.05):
    """Generate log-normal payments with labelled outliers, skewed so the first user has about half."""
    rows = []
    for _ in range(count):
        user = users[0] if rng.random() < 0.5 else rng.choice(users)
        is_outlier = rng.random() < outlier_rate
        amount = rng.lognormvariate(3, 0.4) * (rng.uniform(3, 80) if is_outlier else 1)
        second = rng.uniform(0, seconds)
        rows.append(
            make_payment(second, round(amount, 2), user, injected_anomaly=is_outlier)
        )
    return rows


def make_profile(user, mu=3.0, device="usual", home="home"):
    return {
        "user_id": user,
        "mu": mu,
        "sigma": 0.5,
        "device_id": device,
        "home_location": home,
    }


def assign_offsets(messages):
    """Return the messages with consecutive offsets."""
    return [message | {"msg_offset": offset} for offset, message in enumerate(messages)]


def write_tables(path, **tables):
    """Write or overwrite the given Parquet tables in a data folder and return its path."""
    table_schemas = {
        "transactions": schemas.TRANSACTIONS,
        "topic_messages": schemas.MESSAGES,
        "window_metrics": schemas.WINDOW_METRICS,
        "anomalies": schemas.ANOMALIES,
        "user_profiles": schemas.USER_PROFILES,
        "read_requests": schemas.READ_REQUESTS,
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, table_schemas[name]), path / f"{name}.parquet"
        )
    return str(path)
