"""Job registry: discovers public functions that take ``spark`` and ``source_dir`` and return a DataFrame."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("plans", "reports", "audits", "predictions", "streaming")


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "source_dir"]
        and signature.return_annotation == "DataFrame"
    )


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs: dict[str, Job] = {}
    for package_name in _JOB_PACKAGES:
        package = import_module(f"hearthledger.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(inspect.getmembers(import_module(module.name), _is_job))
    return jobs
