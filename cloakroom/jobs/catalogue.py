"""Look up the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cloakroom.jobs import (
    anonymity,
    configs,
    custody,
    feeds,
    intake,
    models,
    releases,
    risk,
    rules,
    transfers,
    utility,
)

Job = Callable[[SparkSession, str], DataFrame]

# Every public function of these modules is a job.
_MODULES = (
    releases,
    configs,
    intake,
    transfers,
    rules,
    custody,
    anonymity,
    risk,
    utility,
    feeds,
    models,
)


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by function name, in module order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
