"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tiffin.jobs import (
    allergens,
    audits,
    customers,
    dispatch,
    finance,
    kitchen,
    loading,
    maintenance,
    nutrition,
    ordering,
    predictions,
    service,
    streams,
)

JOB_MODULES = (
    service,
    ordering,
    nutrition,
    allergens,
    kitchen,
    dispatch,
    finance,
    customers,
    loading,
    maintenance,
    audits,
    streams,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
