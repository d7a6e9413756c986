"""Helpers for exploding parallel delimited lists into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.packed import split_elements, typed_element


def zip_lists(
    records: DataFrame, list_cols: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` and `places`, which zips `list_cols` up to the shortest list."""
    arrays = records.select(
        *keep_cols, *(split_elements(name).alias(name) for name in list_cols)
    )
    names_sql = ", ".join(f"`{name}`" for name in list_cols)
    sizes_sql = ", ".join(f"size(`{name}`)" for name in list_cols)
    return arrays.select(
        *keep_cols,
        F.expr(
            f"slice(arrays_zip({names_sql}), 1, array_min(array({sizes_sql}))) AS places"
        ),
    )


def unnest(
    records: DataFrame, list_cols: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode `list_cols` together, up to the shortest list, adding a 1-based `list_position`.

    Each list column then holds its raw element. The delimited strings are dropped before the
    explode, so a record's cost is linear in the length of its lists.
    """
    exploded = zip_lists(records, list_cols, keep_cols).select(
        *keep_cols, F.posexplode("places")
    )
    return exploded.select(*keep_cols, F.expr("pos + 1L AS list_position"), "col.*")


def unnest_typed(
    records: DataFrame, list_cols: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Unnest validated records and cast prices, quantities and dates to their types."""
    return unnest(records, list_cols, keep_cols).select(
        *keep_cols, "list_position", *map(typed_element, list_cols)
    )
