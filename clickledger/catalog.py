"""Discover jobs that run on a data directory by their ``(spark, data_dir)`` signature."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from datetime import date, datetime
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from clickledger import models, plans, quality, reports, sketches
from clickledger.functions import clock

FolderJob = Callable[[SparkSession, str], DataFrame]

_PARAMETER_PARSERS = {
    datetime: clock.utc,
    date: date.fromisoformat,
    int: int,
    str | None: str,
}


def discover_folder_jobs() -> dict[str, FolderJob]:
    """Return the job packages' public functions whose signature starts with ``(spark, data_dir)``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, quality, reports, sketches, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_parameters(
    job: FolderJob, raw_params: Mapping[str, str]
) -> dict[str, object]:
    """Parse a job's extra arguments from strings according to its type hints."""
    hints = get_type_hints(job)
    parsers = {
        name: _PARAMETER_PARSERS[hint]
        for name, hint in hints.items()
        if hint in _PARAMETER_PARSERS
    }
    unknown = sorted(raw_params.keys() - parsers.keys())
    if unknown:
        raise ValueError(f"{job.__name__} takes {sorted(parsers)}, not {unknown}")
    return {name: parsers[name](value) for name, value in raw_params.items()}
