"""Job discovery and lookup by name.

A job is a public function in a package's `jobs` module. It takes a SparkSession, a source
directory and optionally a warehouse directory and keyword options, and returns a DataFrame.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "ingest",
    "contacts",
    "leads",
    "marketing",
    "teams",
    "vehicles",
    "estimator",
    "streaming",
)

Job = Callable[..., DataFrame]


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return a package's jobs keyed by name, in definition order."""
    module = importlib.import_module(f"leadmart.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all packages, keyed by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
