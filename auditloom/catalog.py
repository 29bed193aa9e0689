"""Discovery of built-in jobs, so the CLI can look them up by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from auditloom import plans, streaming

Job = Callable[..., DataFrame]


def _is_job_function(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def discover_jobs() -> dict[str, Job]:
    """Return the public batch and streaming functions that require exactly ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {
                name: f
                for name, f in functions
                if f.__module__ == module.name and _is_job_function(f)
            }
    return jobs


def get_job_description(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
