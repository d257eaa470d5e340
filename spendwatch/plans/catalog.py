"""Job registry for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spendwatch.plans import (
    audits,
    baselines,
    detection,
    estimates,
    evaluation,
    ground_truth,
    ingest,
    learning,
    maintenance,
    serving,
    statistics,
    streams,
    triage,
)

_MODULES = (
    streams,
    ingest,
    statistics,
    detection,
    baselines,
    serving,
    triage,
    maintenance,
    evaluation,
    ground_truth,
    learning,
    audits,
    estimates,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
