"""The standard reports: ready-made functions of a session and a data folder.

Each binds an operator to the tables and to the choices in :mod:`footfall.reports.settings`. Where
SQL can state a report's result, the ``_sql`` module beside it does so for DuckDB in a different
formulation, and the tests hold the two against each other.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.reports import (
    activity,
    calendar,
    estimates,
    events,
    experiments,
    funnels,
    loads,
    models,
    retention,
    streams,
)

Report = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    events,
    funnels,
    experiments,
    retention,
    calendar,
    activity,
    estimates,
    models,
    loads,
    streams,
)


def get_standard_reports() -> dict[str, Report]:
    """Every standard report by name: the public functions of the report modules."""
    return {
        name: report
        for module in _MODULES
        for name, report in vars(module).items()
        if inspect.isfunction(report)
        and report.__module__ == module.__name__
        and not name.startswith("_")
    }
