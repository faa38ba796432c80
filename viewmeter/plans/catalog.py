"""Registry of all reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from viewmeter.plans import (
    content,
    custom,
    estimates,
    exporter,
    hits,
    learned,
    responses,
    sessions,
    streams,
    users,
)

_REPORT_MODULES = (
    exporter,
    hits,
    users,
    sessions,
    responses,
    content,
    custom,
    streams,
    estimates,
    learned,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
