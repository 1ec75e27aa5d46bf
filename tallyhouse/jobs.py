"""Job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse import plans, rehearsals, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in ``plans`` and ``streaming`` that take ``spark`` plus ``source``, ``target`` or both."""
    module_names = [
        module_info.name
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return dict(
        sorted(
            job
            for name in module_names
            for job in _iter_module_jobs(importlib.import_module(name))
        )
    )


def discover_dry_runs() -> dict[str, Callable[..., DataFrame]]:
    """Find entry points that need only a source: dry-run wrappers in ``rehearsals`` and jobs that need no wrapper."""
    return dict(sorted((discover_jobs() | dict(_iter_module_jobs(rehearsals))).items()))


def _iter_module_jobs(
    module: ModuleType,
) -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    for name, function in inspect.getmembers(module, inspect.isfunction):
        parameters = inspect.signature(function).parameters.values()
        positional_names = " ".join(
            parameter.name
            for parameter in parameters
            if parameter.kind != parameter.KEYWORD_ONLY
        )
        is_public_definition = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if is_public_definition and positional_names in (
            "spark source",
            "spark target",
            "spark source target",
        ):
            yield name, function
