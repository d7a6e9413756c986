"""Registry of built-in queries. Each takes a session and data directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from orderloom.assistant import queries as assistant
from orderloom.learning import queries as learning
from orderloom.operators import queries as operators
from orderloom.plans import queries as plans
from orderloom.quality import queries as quality
from orderloom.reports import queries as reports
from orderloom.sources import queries as sources
from orderloom.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        sources,
        operators,
        plans,
        quality,
        reports,
        assistant,
        streaming,
        learning,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
