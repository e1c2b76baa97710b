"""Every job as a function of a Spark session and a folder, for notebooks and ad hoc analysis.

The folder is an export. Queries that read only stored tables also accept a store. Queries that
write output use a new folder under ``spark.checkpoint.dir`` and never modify their input. To
choose the output folders, call ``daytally.plans`` instead.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from daytally.period import Period

# Default reference date for these queries.
TODAY = date(2026, 9, 30)

LAST_30_DAYS = Period.for_report(TODAY)
UP_TO_TODAY = Period(end=TODAY)


def by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name: the public functions of this package's public modules."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if not (module_info.ispkg or module_info.name.startswith("_"))
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
