"""Write Parquet files that can be read without running out of memory on very large rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Spark decodes thousands of rows per batch, but a batch never spans row groups. Packed records can
# be 1 MB each and compress 10x, so the default row group size could exhaust a task's heap.
ROW_GROUP_BYTES = 16 * 2**20
# Keep pages small in sorted tables, because a lookup decodes whole pages.
SORTED_PAGE_ROWS = 1024


def write_parquet(
    df: DataFrame,
    path: str,
    sorted_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write `df` to a new folder, range-partitioned and sorted on `sorted_by` if given."""
    options = {"parquet.block.size": ROW_GROUP_BYTES}
    if sorted_by:
        df = df.repartitionByRange(*sorted_by).sortWithinPartitions(*sorted_by)
        options["parquet.page.row.count.limit"] = SORTED_PAGE_ROWS
    df.write.options(**options).parquet(path, compression=compression)
