"""Registry of all built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cardsift.plans import (
    casework,
    detection,
    learning,
    loading,
    replays,
    reports,
    triage,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (loading, triage, replays, detection, casework, reports, learning)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
