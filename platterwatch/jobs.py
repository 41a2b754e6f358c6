"""Discovery of built-in jobs: functions in each package's ``queries`` module that take a session and a data directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

JOB_PACKAGES = (
    "plans",
    "sources",
    "operators",
    "reliability",
    "fleet",
    "smart",
    "audits",
    "streaming",
    "models",
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all job functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__package__}.{package}.queries")
        for package in JOB_PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
