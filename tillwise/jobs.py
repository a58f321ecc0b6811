"""Job discovery. A job is any public function that takes a session and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("ingest", "plans", "forecasting", "streaming", "learning")


def iter_job_modules() -> Iterator[ModuleType]:
    """Import and yield every module in the job packages."""
    for name in _JOB_PACKAGES:
        package = import_module(f"tillwise.{name}")
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            yield import_module(module.name)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions with the signature ``(spark, data_dir, ...)`` by name. New jobs need no registration."""
    return {
        name: function
        for module in iter_job_modules()
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).partition("\n")[0]
