"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from moodatlas.plans import (
    breakdowns,
    collection,
    coverage,
    dashboard,
    estimates,
    landing,
    models,
    posts,
    publishing,
    stages,
    streams,
    vocabulary,
)

Job = Callable[..., DataFrame]

_MODULES = (
    collection,
    landing,
    publishing,
    posts,
    stages,
    coverage,
    breakdowns,
    vocabulary,
    dashboard,
    estimates,
    models,
    streams,
)


def all_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take ``spark, data_dir`` first, by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
