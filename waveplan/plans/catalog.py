"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from waveplan.plans import (
    audits,
    deployment,
    estimates,
    figures,
    labels,
    maintenance,
    measures,
    questions,
    reports,
    sequencing,
    steps,
    streams,
)

JOB_MODULES = (
    deployment,
    measures,
    labels,
    reports,
    questions,
    sequencing,
    audits,
    maintenance,
    streams,
    estimates,
    steps,
    figures,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
