"""Job discovery by package and name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "valuation",
    "market",
    "portfolio",
    "risk",
    "reporting",
    "quality",
    "streaming",
    "models",
)


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = import_module(f"fundlake.{package}.queries")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
