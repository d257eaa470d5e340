"""``mapInArrow`` kernels for the two sequential steps that Spark expressions cannot implement.

Both operate on binned amounts rather than events, and report when a bin is too coarse for an exact
result. This module imports nothing from the library and is pickled by value, so workers do not
need the library installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_CHUNK = 200_000


def merge_by_slot(
    slot_ids: np.ndarray, parts: np.ndarray, num_slots: int
) -> np.ndarray:
    """Merge summaries by slot id. Each column of ``parts`` is one summary: count, mean and m2."""
    n, part_means, m2 = parts
    count = np.bincount(slot_ids, n, num_slots)
    mean = np.zeros(num_slots)
    # Shift by one of the slot's own partial means to avoid rounding error for identical amounts.
    mean[slot_ids] = part_means
    mean += np.bincount(
        slot_ids, n * (part_means - mean[slot_ids]), num_slots
    ) / np.maximum(count, 1)
    return np.array(
        [
            count,
            mean,
            np.bincount(
                slot_ids, m2 + n * (part_means - mean[slot_ids]) ** 2, num_slots
            ),
        ]
    )


def _outlier_bounds(summaries: np.ndarray, threshold: float) -> np.ndarray:
    """Return each summary's mean, standard deviation, and lower and upper outlier bounds."""
    count, mean, m2 = summaries
    stddev = np.sqrt(m2 / np.maximum(count - 1, 1))
    max_deviation = np.where(stddev > 0, threshold * stddev, np.inf)
    return np.array([mean, stddev, mean - max_deviation, mean + max_deviation])


def _columns_to_numpy(batch: pa.RecordBatch, *names: str) -> np.ndarray:
    return np.array([batch[name].to_numpy(zero_copy_only=False) for name in names])


def _group_start_mask(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return a mask marking the first row of each run of equal keys."""
    key_changes = [
        np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
    ]
    return np.concatenate([[True], np.any(key_changes, axis=0)])


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Combine sorted batches into large chunks without splitting a group across chunks."""
    buffer, new_row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        new_row_count += batch.num_rows
        if new_row_count >= _ROWS_PER_CHUNK:
            chunk = pa.concat_batches(buffer)
            last_group_start = np.flatnonzero(_group_start_mask(chunk, *keys))[-1]
            if last_group_start:
                yield chunk[:last_group_start]
            buffer = [chunk[last_group_start:]]
            new_row_count = 0
    if buffer:
        yield pa.concat_batches(buffer)


def walk_panes(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, width: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Score each pane against the inliers of the preceding ``width`` panes, within each block.

    Expects bin summaries sorted by user, block and pane. Supplied ``floor`` and ``ceiling`` values
    override the computed bounds. Yields a result row for each of a block's own panes, and for the
    overlap (``borrowed``) panes they depend on.
    """
    for bins in _rebatch_by_group(batches, "user_id", "block"):
        yield _walk(bins, schema, width, threshold)


def _walk(
    bins: pa.RecordBatch, schema: pa.Schema, width: int, threshold: float
) -> pa.RecordBatch:
    """Score a chunk, vectorized across blocks: step k scores the k-th pane of every block."""
    is_pane_start = _group_start_mask(bins, "user_id", "block", "pane")
    panes = bins.filter(is_pane_start)
    bin_to_pane = is_pane_start.cumsum() - 1
    is_block_start = _group_start_mask(panes, "user_id", "block")
    pane_numbers = panes["pane"].to_numpy()
    block_starts = np.flatnonzero(is_block_start)
    pane_to_block = is_block_start.cumsum() - 1
    bin_to_step = bin_to_pane - block_starts[pane_to_block[bin_to_pane]]
    bins_by_step = np.split(
        np.argsort(bin_to_step, stable=True), np.bincount(bin_to_step).cumsum()[:-1]
    )

    bin_summaries = _columns_to_numpy(bins, "n", "mean", "m2")
    bound_overrides = _columns_to_numpy(panes, "floor", "ceiling")
    inlier_summaries = np.zeros((3, len(panes)))
    bounds = np.zeros((4, len(panes)))
    is_inlier = np.zeros(len(bins), bool)
    for step, bin_idx in enumerate(bins_by_step):
        pane_idx, slot_ids = np.unique(bin_to_pane[bin_idx], return_inverse=True)
        preceding_idx = pane_idx[:, None] - np.arange(1, min(step, width) + 1)
        in_baseline = (
            pane_numbers[preceding_idx] >= pane_numbers[pane_idx, None] - width
        ) & (inlier_summaries[0, preceding_idx] > 0)
        baselines = merge_by_slot(
            in_baseline.nonzero()[0],
            inlier_summaries[:, preceding_idx[in_baseline]],
            len(pane_idx),
        )
        step_bounds = _outlier_bounds(baselines, threshold)
        step_bounds[2:] = np.where(
            np.isnan(bound_overrides[:, pane_idx]),
            step_bounds[2:],
            bound_overrides[:, pane_idx],
        )
        bin_means = bin_summaries[1, bin_idx]
        in_bounds = ~(
            (bin_means < step_bounds[2, slot_ids])
            | (bin_means > step_bounds[3, slot_ids])
        )
        inlier_summaries[:, pane_idx] = merge_by_slot(
            slot_ids[in_bounds], bin_summaries[:, bin_idx[in_bounds]], len(pane_idx)
        )
        bounds[:, pane_idx], is_inlier[bin_idx] = step_bounds, in_bounds

    (low, high), (floor, ceiling) = (
        _columns_to_numpy(bins, "low", "high"),
        bounds[2:, bin_to_pane],
    )
    has_outliers = (low < floor) | (high > ceiling)
    pane_starts = np.flatnonzero(is_pane_start)
    result_columns = [
        *panes.select(["user_id", "pane", "borrowed"]).columns,
        *bounds,
        inlier_summaries[0].astype(np.int64),
        np.minimum.reduceat(np.where(is_inlier, low, np.inf), pane_starts),
        np.logical_or.reduceat(has_outliers, pane_starts),
        np.logical_or.reduceat(
            has_outliers & (high >= floor) & (low <= ceiling), pane_starts
        ),
    ]
    first_owned_pane = np.minimum.reduceat(
        np.where(panes["borrowed"], np.inf, pane_numbers), block_starts
    )
    return pa.record_batch(result_columns, schema=schema).filter(
        pane_numbers >= first_owned_pane[pane_to_block] - width
    )


def clip_users(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Sigma-clip each user's bins until convergence, vectorized across the users in a chunk.

    Expects bin summaries sorted by user. Yields one row per user. If any clipping bound fell inside
    a bin, the last column holds that user's bounds from every iteration.
    """
    for bins in _rebatch_by_group(batches, "user_id"):
        yield _clip(bins, schema, threshold)


def _clip(bins: pa.RecordBatch, schema: pa.Schema, threshold: float) -> pa.RecordBatch:
    is_user_start = _group_start_mask(bins, "user_id")
    users = bins["user_id"].filter(is_user_start)
    bin_to_user = is_user_start.cumsum() - 1
    active_bins = _columns_to_numpy(bins, "n", "mean", "m2", "low", "high")
    total_count = np.bincount(bin_to_user, active_bins[0])
    count, mean, stddev = np.zeros((3, len(users)))
    clip_iterations = np.zeros(len(users), np.int32)
    is_ambiguous = np.zeros(len(users), bool)
    bounds_history = []

    while bin_to_user.size:
        active_users, slot_ids = np.unique(bin_to_user, return_inverse=True)
        summaries = merge_by_slot(slot_ids, active_bins[:3], len(active_users))
        bounds = _outlier_bounds(summaries, threshold)
        count[active_users], mean[active_users], stddev[active_users] = (
            summaries[0],
            *bounds[:2],
        )
        bounds_history.append((active_users, bounds[2:].T))

        (_, bin_means, _, low, high), (floor, ceiling) = (
            active_bins,
            bounds[2:, slot_ids],
        )
        straddles_bound = (
            ((low < floor) | (high > ceiling)) & (high >= floor) & (low <= ceiling)
        )
        is_ambiguous[bin_to_user[straddles_bound]] = True
        is_outlier = (bin_means < floor) | (bin_means > ceiling)
        was_clipped = np.bincount(bin_to_user[is_outlier], minlength=len(users)) > 0
        clip_iterations += was_clipped
        remains_active = was_clipped[bin_to_user] & ~is_outlier
        bin_to_user = bin_to_user[remains_active]
        active_bins = active_bins[:, remains_active]

    bounds_by_user = [[] if ambiguous else None for ambiguous in is_ambiguous]
    for active_users, bound_pairs in bounds_history:
        for user_idx, bound_pair in zip(
            active_users[is_ambiguous[active_users]],
            bound_pairs[is_ambiguous[active_users]],
        ):
            bounds_by_user[user_idx].extend(bound_pair)
    count_columns = [count.astype(np.int64), (total_count - count).astype(np.int64)]
    return pa.record_batch(
        [
            users,
            clip_iterations,
            *count_columns,
            mean,
            pa.array(stddev, mask=count < 2),
            bounds_by_user,
        ],
        schema=schema,
    )
