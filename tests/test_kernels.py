"""Test that Arrow kernel results are independent of input batch boundaries."""

from random import Random

import pyarrow as pa
import pytest

from spendwatch.operators import kernels
from tests import brute_force
from tests.compare import assert_same_rows

CLIPPED_STATS_SCHEMA = pa.schema(
    {
        "user_id": pa.string(),
        "removals": pa.int32(),
        "kept": pa.int64(),
        "removed": pa.int64(),
        "mean": pa.float64(),
        "stddev": pa.float64(),
        "cuts": pa.list_(pa.float64()),
    }
)


@pytest.mark.parametrize(
    "batch_rows, chunk_rows", [(1, 1), (7, 20), (50, 50), (1_000, 10_000)]
)
def test_user_rows_are_not_split_across_chunks(monkeypatch, batch_rows, chunk_rows):
    monkeypatch.setattr(kernels, "_ROWS_PER_CHUNK", chunk_rows)
    rng = Random(7)
    row_counts = {"a": 1, "b": 49, "c": 300, "d": 2}
    amounts_by_user = {
        user: [rng.lognormvariate(3, 1) for _ in range(row_counts[user])]
        for user in row_counts
    }
    bins = [
        {
            "user_id": user,
            "n": 1,
            "mean": amount,
            "m2": 0.0,
            "low": amount,
            "high": amount,
        }
        for user in amounts_by_user
        for amount in amounts_by_user[user]
    ]
    batches = pa.Table.from_pylist(bins).to_batches(batch_rows)
    assert_same_rows(
        pa.Table.from_batches(
            kernels.clip_users(batches, CLIPPED_STATS_SCHEMA, threshold=3.0)
        ),
        [
            (
                user,
                *brute_force.compute_sigma_clipped_stats(amounts_by_user[user]),
                None,
            )
            for user in amounts_by_user
        ],
    )
