"""Default dates and seeds for the jobs. Each can be overridden with a keyword argument."""

from datetime import UTC, datetime

# As-of time for reading the stored tables when a job is not given ``now``.
NOW = datetime(2024, 3, 10, 23, 30, tzinfo=UTC)

# The midnight after ``NOW``, when the processor is stopped for retention cleanup.
RESUMED_AT = datetime(2024, 3, 11, tzinfo=UTC)

# Bounds of the archive's last day, which is held out from training.
HOLDOUT_START = datetime(2024, 2, 29, tzinfo=UTC)
ARCHIVE_END = datetime(2024, 3, 1, tzinfo=UTC)

# Start time for synthetic traffic, and the seed for all random sampling.
TRAFFIC_START = datetime(2024, 1, 1, tzinfo=UTC)
SEED = 42
