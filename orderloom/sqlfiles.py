"""Loader for the reference `.sql` files stored alongside the queries.

Each file is an independent DuckDB implementation of a query over the tables in a data folder,
used to validate the output of the Spark job.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

_INCLUDE = re.compile(r"\$\{([\w.]+)\.(\w+)\}")


def sql_for(query: Callable[..., object]) -> str:
    """Load the reference SQL for a query function from the file of the same name in its package."""
    return read_sql(query.__module__.rpartition(".")[0], query.__name__)


def read_sql(package: str, name: str) -> str:
    """Read `sql/<name>.sql` from a package, recursively expanding `${package.name}` includes."""
    sql = (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: read_sql(*match.groups()).rstrip(), sql)
