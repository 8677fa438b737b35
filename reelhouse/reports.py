"""Report registry: discovers functions that take a Spark session and a data directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

Report = Callable[..., DataFrame]

REPORT_PACKAGES = (
    "analytics",
    "history",
    "jobs",
    "ml",
    "plans",
    "quality",
    "streaming",
)


def all_reports() -> dict[str, Report]:
    """Find public functions in the report packages whose parameters begin ``(spark, data_dir)``."""
    reports = {}
    for name in REPORT_PACKAGES:
        package = importlib.import_module(f"reelhouse.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            reports.update(
                inspect.getmembers(
                    importlib.import_module(module_info.name), _is_report
                )
            )
    return reports


def summary(report: Report) -> str:
    """Return the first line of the report's docstring."""
    return inspect.getdoc(report).splitlines()[0]


def default_settings(report: Report) -> dict[str, Any]:
    """Return the report's settings, such as dates and thresholds, with their defaults."""
    params = list(inspect.signature(report).parameters.values())[2:]
    return {param.name: param.default for param in params}


def parse_settings(report: Report, assignments: Iterable[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into report arguments, casting each to its default's type."""
    defaults, settings = default_settings(report), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            valid_names = ", ".join(defaults) or "none"
            raise ValueError(
                f"{report.__name__} has no setting {name!r}; it has {valid_names}"
            )
        value_type = type(defaults[name])
        settings[name] = (
            date.fromisoformat(raw_value)
            if value_type is date
            else value_type(raw_value)
        )
    return settings


def _is_report(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
