"""Python UDFs for stateful scoring: pre-aggregate panes per task, then maintain per-user state.

The module is pickled by value, so workers do not need the library installed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

from spendwatch.operators.kernels import merge_by_slot

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTIAL_STATS_SCHEMA = "user_id string, pane long, n long, mean double, m2 double"
BASELINE_SCHEMA = "user_id string, pane long, has_baseline boolean, window_mean double, window_stddev double"

# Each user bucket's state is a `PARTIAL_STATS_SCHEMA` table, serialized as an Arrow IPC stream.
STATE_SCHEMA = "panes binary"

# Supported watermark range. Spark initializes the watermark to 0 and treats earlier rows as late.
# Pandas cannot represent dates after 2262.
TIMESTAMP_RANGE_MS = 1, pd.Timestamp("2262").value // 1_000_000

_COLUMNS = ["user_id", "pane", "n", "mean", "m2"]
_ROWS_PER_SUMMARY = 1_000_000

# Use NumPy arrays because buckets are so small that pandas' per-call overhead would dominate.
_Panes = dict[str, np.ndarray]


def summarize_panes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a task's events to partial aggregates per user and pane, in bounded memory."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= _ROWS_PER_SUMMARY:
            yield from _compute_partial_stats(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield from _compute_partial_stats(buffer)


def _compute_partial_stats(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    groups = pa.Table.from_batches(batches).group_by(
        ["user_id", "pane"], use_threads=False
    )
    aggregations = ("count", "mean", "variance", "min", "max")
    table = groups.aggregate([("amount", agg) for agg in aggregations])
    n, mean, variance, min_amount, max_amount = (
        table[f"amount_{agg}"] for agg in aggregations
    )
    is_constant = pc.equal(min_amount, max_amount)
    summary = {
        "n": n,
        "mean": pc.if_else(is_constant, min_amount, mean),
        "m2": pc.if_else(is_constant, 0.0, pc.multiply(variance, n)),
    }
    return pa.table(
        {"user_id": table["user_id"], "pane": table["pane"], **summary}
    ).to_batches()


def _pick(panes: _Panes, indexer: np.ndarray) -> _Panes:
    return {name: column[indexer] for name, column in panes.items()}


def _panes_from_pandas(frame: pd.DataFrame) -> _Panes:
    columns = {name: frame[name].to_numpy() for name in _COLUMNS}
    return {**columns, "arrived": np.ones(len(frame), bool)}


def _deserialize_panes(serialized: bytes) -> _Panes:
    table = pa.ipc.open_stream(serialized).read_all()
    columns = {name: table[name].to_numpy() for name in _COLUMNS}
    return {**columns, "arrived": np.zeros(len(table), bool)}


def _serialize_panes(panes: _Panes) -> bytes:
    table = pa.table({name: panes[name] for name in _COLUMNS})
    buffer = pa.BufferOutputStream()
    with pa.ipc.new_stream(buffer, table.schema) as writer:
        writer.write_table(table)
    return buffer.getvalue().to_pybytes()


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _merge_panes(chunks: list[_Panes]) -> _Panes:
    """Merge into one row per user and pane, sorted by ``owner`` (a user index), then pane."""
    partials = {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
    partials["owner"] = (
        pa.array(partials["user_id"]).dictionary_encode().indices.to_numpy()
    )
    partials = _pick(partials, np.lexsort((partials["pane"], partials["owner"])))
    is_new_key = _differs_from_previous(partials["owner"]) | _differs_from_previous(
        partials["pane"]
    )
    slot = is_new_key.cumsum() - 1
    n, mean, m2 = merge_by_slot(
        slot,
        np.array([partials["n"], partials["mean"], partials["m2"]]),
        is_new_key.sum(),
    )
    is_updated = np.bincount(slot, partials["arrived"]) > 0
    return dict(
        _pick(partials, is_new_key),
        n=n.astype(np.int64),
        mean=mean,
        m2=m2,
        arrived=is_updated,
    )


def _compute_baselines(panes: _Panes, max_gap: int | None) -> pd.DataFrame:
    """For each pane with new events, return the statistics of the user's previous pane."""
    updated_indices = np.flatnonzero(panes["arrived"])
    current = _pick(panes, updated_indices)
    previous = _pick(panes, updated_indices - 1)
    has_baseline = ~_differs_from_previous(panes["owner"])[updated_indices]
    if max_gap is not None:
        has_baseline &= current["pane"] - previous["pane"] <= max_gap
    stddev = np.sqrt(
        previous["m2"] / np.where(previous["n"] > 1, previous["n"] - 1, np.nan)
    )
    stats = {
        "has_baseline": has_baseline,
        "window_mean": previous["mean"],
        "window_stddev": stddev,
    }
    return pd.DataFrame(
        {"user_id": current["user_id"], "pane": current["pane"], **stats}, copy=False
    )


def make_baseline_state_func(
    slide_ms: int, lateness_ms: int, max_gap: int | None
) -> Callable:
    """Build a state function that emits the user's previous pane as each updated pane's baseline.

    State retains the panes that start after the watermark and each user's last pane before it,
    which is sufficient for any on-time pane. A user's state expires after ``max_gap`` idle panes.
    """

    def update_state(_: tuple, partials: Iterable[pd.DataFrame], state: GroupState):
        watermark = state.getCurrentWatermarkMs() or -np.inf
        incoming = map(_panes_from_pandas, partials)
        on_time = (
            _pick(chunk, chunk["pane"] * slide_ms > watermark) for chunk in incoming
        )
        chunks = [chunk for chunk in on_time if len(chunk["pane"])]
        if state.exists:
            chunks.append(_deserialize_panes(state.get[0]))
        if not chunks:
            return
        panes = _merge_panes(chunks)

        starts_ms = panes["pane"] * slide_ms
        candidate_watermark = min(starts_ms.max(), TIMESTAMP_RANGE_MS[1]) - lateness_ms
        is_closed = starts_ms <= (
            max(watermark, candidate_watermark)
            if candidate_watermark > 0
            else watermark
        )
        is_latest = np.roll(_differs_from_previous(panes["owner"]), -1)
        retain_mask = is_latest | ~np.roll(is_closed, -1)
        if max_gap is not None:
            expiry_ms = (
                panes["pane"][is_latest][panes["owner"]] + max_gap + 1
            ) * slide_ms
            retain_mask &= expiry_ms > watermark
            if retain_mask.any():
                state.setTimeoutTimestamp(
                    max(int(expiry_ms[retain_mask].min()), TIMESTAMP_RANGE_MS[0])
                )
        if retain_mask.any():
            state.update((_serialize_panes(_pick(panes, retain_mask)),))
        else:
            state.remove()
        yield _compute_baselines(panes, max_gap)

    return update_state
