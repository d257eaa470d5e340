"""Flag outliers against baselines that exclude earlier outliers, to prevent outlier masking.

Each pane's result depends on the preceding panes, but one sequential task per user does not scale.
Instead, all blocks of all users are scanned in parallel, using two approximations that are then
verified:

* Amounts are binned, and each bin is kept or flagged as a whole. This is exact unless an outlier
  bound falls inside a bin.
* A block warms up on overlap (``borrowed``) panes from the previous block. This is exact if it
  keeps the same amounts in those panes as the block that owns them.

Users that fail a check are rescanned, with finer bins near the previous iteration's bounds, and
with those bounds applied to the overlap panes. Each iteration corrects at least the first incorrect
pane, and most users converge in two or three. When a dependency propagates across many blocks, an
iteration would resolve only one of them, so the block size grows sharply after each further
iteration that still finds a mismatch at a block boundary. The result is exact.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendwatch.functions import moments
from spendwatch.functions.bins import log_bin
from spendwatch.functions.scores import MERGE_MARGIN, is_finite
from spendwatch.operators.kernels import walk_panes
from spendwatch.operators.panes import (
    BLOCK_KEY,
    PANE_KEY,
    block_size,
    assign_overlapping_blocks,
    with_pane,
)
from spendwatch.operators.scoring import with_z_score
from spendwatch.schemas import BOOLEAN, DOUBLE, LONG, optional
from spendwatch.settings import THRESHOLD, SlidingWindowSpec
from spendwatch.sources.folders import materialize, scratch_tables

_BIN_RESOLUTION = 32
_WARM_UP_WINDOWS = 4

# With ten-second panes, a block grows from three hours to a week, and then to over a year.
_BLOCK_GROWTH = 64

# Per-pane output: the baseline, the outlier bounds, and the result of applying those bounds.
_PANE_RESULT_FIELDS = optional(
    pane=LONG,
    borrowed=BOOLEAN,
    window_mean=DOUBLE,
    window_stddev=DOUBLE,
    floor=DOUBLE,
    ceiling=DOUBLE,
    kept_count=LONG,
    kept_low=DOUBLE,
    has_flags=BOOLEAN,
    unsure=BOOLEAN,
)


def flag_with_clean_baselines(
    events: DataFrame,
    windows: SlidingWindowSpec = SlidingWindowSpec(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return outliers against the unflagged amounts in each user's last complete window.

    Adds ``z_score``, ``window_mean`` and ``window_stddev``. The iterations run eagerly.
    """
    events_with_pane = with_pane(events, windows.slide)
    null_bound = lit(None).cast("double")
    pending = events_with_pane.withColumns({"floor": null_bound, "ceiling": null_bound})
    converged_results, block_scale = [], 1
    with scratch_tables(events.sparkSession) as save:
        for iteration in count(1):
            pane_results = save(_walk(pending, windows, threshold, block_scale))
            unconverged_users = save(_find_unconverged_users(pane_results))
            owned_panes = pane_results.where(~col("borrowed"))
            (has_boundary_mismatch,) = unconverged_users.agg(F.max("at_border")).first()
            if has_boundary_mismatch is None:
                break
            converged_results.append(
                owned_panes.join(unconverged_users, "user_id", "left_anti")
            )
            bounds = owned_panes.join(unconverged_users, "user_id", "left_semi").select(
                *PANE_KEY, "floor", "ceiling"
            )
            # Spark splits a skewed join only if nothing downstream relies on its partitioning.
            pending = save(pending.select(*PANE_KEY, "amount").join(bounds, PANE_KEY))
            if has_boundary_mismatch and iteration > 1:
                block_scale = min(block_scale * _BLOCK_GROWTH, 1 << 32)
        flagged_panes = materialize(
            reduce(DataFrame.unionByName, converged_results, owned_panes).where(
                "has_flags"
            )
        )

    is_out_of_bounds = (col("amount") < col("floor")) | (col("amount") > col("ceiling"))
    flags = events_with_pane.join(flagged_panes, PANE_KEY).where(is_out_of_bounds)
    return with_z_score(flags.select(*events.columns, "window_mean", "window_stddev"))


def _walk(
    pending: DataFrame, windows: SlidingWindowSpec, threshold: float, stretch: int
) -> DataFrame:
    """Bin each pane's amounts around its estimated ``floor`` and ``ceiling``, then scan all blocks."""
    amount = col("amount")
    floor = col("floor")
    ceiling = col("ceiling")
    nearest_bound = when(amount - floor < ceiling - amount, floor).otherwise(ceiling)
    bin_origin = when(is_finite(nearest_bound), nearest_bound).otherwise(0.0)
    bins = pending.groupBy(
        *PANE_KEY,
        floor,
        ceiling,
        bin_origin,
        log_bin(amount - bin_origin, _BIN_RESOLUTION),
    ).agg(*moments.summarize(amount))

    lookback_panes = _WARM_UP_WINDOWS * windows.panes
    overlap_bounds = {
        name: when(col("borrowed"), col(name)) for name in ("floor", "ceiling")
    }
    schema = StructType([pending.schema["user_id"], *_PANE_RESULT_FIELDS])
    scan_partition = partial(
        walk_panes,
        schema=to_arrow_schema(schema),
        width=windows.panes,
        threshold=threshold * MERGE_MARGIN,
    )
    return (
        assign_overlapping_blocks(
            bins, lookback_panes, stretch * block_size(lookback_panes)
        )
        .select(
            *BLOCK_KEY,
            "pane",
            "borrowed",
            *moments.alias_columns(overlap_bounds),
            *moments.SUMMARY_COLUMNS,
        )
        .repartition(*BLOCK_KEY)
        .sortWithinPartitions(xxhash64(*BLOCK_KEY), *BLOCK_KEY, "pane", "low")
        .mapInArrow(scan_partition, schema)
    )


def _find_unconverged_users(pane_results: DataFrame) -> DataFrame:
    """Return users with a bound inside a bin, or a pane whose result differs between two blocks."""
    is_overlap = col("borrowed")
    mismatched_panes = pane_results.where(is_overlap).join(
        pane_results.where(~is_overlap),
        [*PANE_KEY, "kept_count", "kept_low"],
        "left_anti",
    )
    unconverged_panes = pane_results.where("unsure").unionByName(mismatched_panes)
    return unconverged_panes.groupBy("user_id").agg(
        F.max(is_overlap).alias("at_border")
    )
