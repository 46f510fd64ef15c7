"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from adlens.plans import (
    campaigns,
    checks,
    dashboard,
    insights,
    live,
    loading,
    modelling,
    reporting,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    loading,
    checks,
    reporting,
    dashboard,
    insights,
    campaigns,
    modelling,
    live,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module``, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
