"""Registry of the library's jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "snapshots",
    "streaming",
    "plans",
    "metrics",
    "maintenance",
    "audits",
    "analytics",
    "learning",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `jobs` module. All take `(spark, data_dir)`."""
    modules = [import_module(f"tillstream.{package}.jobs") for package in PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
