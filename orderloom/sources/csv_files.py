"""Read and write delimited files with a header, using CSV quoting so that values round-trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quoted values may span lines, so the files are not splittable. Cap the rows per file to preserve
# read parallelism.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write `df` to a new folder. Dates are formatted as YYYY-MM-DD; file names follow row order."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(path, sep=separator)


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    separator: str = ",",
) -> DataFrame:
    """Read files with `schema`. Empty strings become null; a bad header or value fails the read."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(list(paths), schema=schema, sep=separator)
