"""Read text files as numbered lines, each paired with its own file's header.

Spark's CSV reader applies one header to all files and does not preserve line order. Loads need
per-file headers and line order, so files are read as text and line numbers are derived from the
line counts of preceding input splits. The first scan only counts lines. The second broadcast-joins
two offsets per split, which scales to about a million splits (128 TB); the text is shuffled only
beyond that limit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import with_join_hint
from orderloom.scratch import materialize, materialize_with_metrics
from orderloom.session import session_settings
from orderloom.sources.filesystem import FileSystem

_SPLIT_KEY = ["path", "split_start"]
_PART_FILE_PATTERN = "file_name=([^/]*)/[^/]*$"
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


@contextmanager
def open_data_lines(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield a DataFrame of the non-empty, non-header lines at `path` (a file, folder or glob).

    Columns: `file_name` (relative to `path`), `line_no` (1-based physical line number), `record_no`
    (counting only the returned lines), `header` (the file's first line) and `line_text`.

    A large file may be delivered as part files in a folder named `file_name=<its name>`. The parts
    are treated as one file, ordered by part number, and only the first has a header.

    Use the DataFrame only inside the `with` block, which keeps input splits stable as executors
    are added or removed.
    """
    min_partitions = spark.conf.get(_MIN_PARTITIONS_SETTING, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with session_settings(spark, {_MIN_PARTITIONS_SETTING: min_partitions}):
        lines_df = _read_lines_with_counters(spark, path)
        splits_df, metrics = materialize_with_metrics(
            _compute_split_offsets(lines_df, _file_name(spark, path)),
            "splits",
            count=F.count("*"),
            name_bytes=F.sum(F.octet_length("file_name")),
            headers=F.hll_sketch_estimate(F.hll_sketch_agg("header_id")),
            header_bytes=F.coalesce(F.max(F.octet_length("header")), F.lit(0)),
        )
        offsets_df = with_join_hint(
            splits_df.drop("header"), metrics["count"], metrics["name_bytes"]
        )
        headers_df = splits_df.select("header_id", "header").distinct()
        headers_df = with_join_hint(
            headers_df, metrics["headers"], metrics["headers"] * metrics["header_bytes"]
        )
        line_offset_expr = "coalesce(line_shift, raise_error('files were split anew while they were read'))"
        yield (
            lines_df.filter("filled IS NOT NULL")
            .join(offsets_df, "split", "left")
            .join(headers_df, "header_id", "left")
            .selectExpr(
                "file_name",
                f"place + {line_offset_expr} AS line_no",
                "filled + record_shift AS record_no",
                "header",
                "line_text",
            )
            .filter("line_no > 1")
        )


def extract_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop empty lines and each file's header from a DataFrame of text lines."""
    headers_df = lines_df.groupBy("file_name").agg(F.min("line_no").alias("header_no"))
    joined_df = lines_df.filter("line_text != ''").join(
        materialize(headers_df, "headers"), "file_name"
    )
    return joined_df.filter("line_no > header_no").drop("header_no")


def _read_lines_with_counters(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with two sequential per-split counters: `place` (all) and `filled` (non-empty)."""
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        """xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length,
            spark_partition_id()) AS split""",
        "monotonically_increasing_id() AS place",
        "IF(value != '', monotonically_increasing_id(), NULL) AS filled",
        "value AS line_text",
    )


def _compute_split_offsets(lines_df: DataFrame, file_name: Column) -> DataFrame:
    """Return each split's file name, header and offsets from counters to line and record numbers."""
    splits_df = lines_df.groupBy("split", *_SPLIT_KEY).agg(
        F.count("*").alias("lines"),
        F.count("filled").alias("filled_lines"),
        F.max("place").alias("last_place"),
        F.max("filled").alias("last_filled"),
        F.expr("min_by(IF(split_start = 0, line_text, NULL), place) AS first_line"),
    )
    cumulative_window = Window.partitionBy("file_name").orderBy(
        F.length("path"), *_SPLIT_KEY
    )
    header = F.first("first_line").over(cumulative_window)
    cumulative_records = F.sum("filled_lines").over(cumulative_window) - (
        header != ""
    ).cast("int")
    return splits_df.withColumn("file_name", file_name).select(
        "split",
        "file_name",
        header.alias("header"),
        F.xxhash64(header).alias("header_id"),
        (F.sum("lines").over(cumulative_window) - F.col("last_place")).alias(
            "line_shift"
        ),
        (cumulative_records - F.col("last_filled")).alias("record_shift"),
    )


def _file_name(spark: SparkSession, path: str) -> Column:
    """Return the file name relative to `path`'s non-glob prefix. Part files use their folder's name."""
    base_path = re.sub(r"/[^/]*[*?\[{].*", "", FileSystem(spark, path).qualified(path))
    file_path = _unescape(F.regexp_replace("path", "^[^/]*(//[^/]*)?", ""))
    relative_path = F.when(
        file_path == base_path, F.substring_index(file_path, "/", -1)
    ).otherwise(F.substr(file_path, F.lit(len(base_path.rstrip("/")) + 2)))
    logical_name = _unescape(F.regexp_replace(relative_path, _PART_FILE_PATTERN, "$1"))
    return F.when(relative_path.rlike(_PART_FILE_PATTERN), logical_name).otherwise(
        relative_path
    )


def _unescape(path: Column) -> Column:
    """Percent-decode a path without converting plus signs to spaces."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
