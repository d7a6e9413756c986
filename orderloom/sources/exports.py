"""Parse packed export files: tab-separated, one customer record per line, mapped by header name.

If a header name is duplicated, the last occurrence is used. Unknown columns and extra fields are
ignored. This module does not unpack list fields or validate values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.evaluation import evaluate_once
from orderloom.schemas import EXPORT_HEADERS
from orderloom.scratch import materialize
from orderloom.sources.text_lines import open_data_lines

# Sort key that puts export records in source file order.
FILE_ORDER = ("file_name", "line_no")

_POSITION_COLUMNS = (*FILE_ORDER, "record_no")
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^\t]*+'


def read_literal_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path` with `parse_literal_records` and materialize the result."""
    with open_data_lines(spark, path) as lines_df:
        return materialize(parse_literal_records(lines_df), "records")


def read_quoted_export(
    spark: SparkSession, path: str, *, quoted_header: bool = True
) -> DataFrame:
    """Read the files at `path` with `parse_quoted_records` and materialize the result."""
    with open_data_lines(spark, path) as lines_df:
        return materialize(
            parse_quoted_records(lines_df, quoted_header=quoted_header), "records"
        )


def parse_literal_records(lines_df: DataFrame) -> DataFrame:
    """Split on every tab, even inside quotes, and strip leading and trailing quotes from each value.

    Fields missing from the line or its header default to an empty string.
    """
    return _map_fields_by_header(
        lines_df, F.split("line_text", "\t"), F.split("header", "\t")
    ).selectExpr(
        *_POSITION_COLUMNS,
        *(f"""coalesce(btrim({name}, '"'), '') AS {name}""" for name in EXPORT_HEADERS),
    )


def parse_quoted_records(lines_df: DataFrame, *, quoted_header: bool) -> DataFrame:
    """Parse lines with CSV quoting: quoted fields may contain tabs and escape quotes by doubling.

    Empty and missing fields are null. A line with an unclosed quote, or with text after a closing
    quote, is flagged `malformed`: its fields are null and the raw line is kept in `malformed_line`.
    Records never span lines, so an unbalanced quote cannot corrupt subsequent records.

    With `quoted_header`, the same rules apply to the header; a malformed header maps no fields.
    """
    header_names = F.split("header", "\t")
    if quoted_header:
        header_names = F.transform(_split_quoted_fields("header"), _unquote)
    is_malformed = F.col("fields").isNull()
    return _map_fields_by_header(
        lines_df, _split_quoted_fields("line_text"), header_names
    ).select(
        *_POSITION_COLUMNS,
        is_malformed.alias("malformed"),
        F.when(is_malformed, F.col("line_text")).alias("malformed_line"),
        *(_unquote(F.col(name)).alias(name) for name in EXPORT_HEADERS),
    )


def with_header_names(records_df: DataFrame) -> DataFrame:
    """Rename the record columns to their export header names."""
    return records_df.withColumnsRenamed(EXPORT_HEADERS)


def _map_fields_by_header(
    lines_df: DataFrame, fields: Column, header_names: Column
) -> DataFrame:
    """Add the `fields` array and a column per record field, by its position in `header_names`."""
    split_df = lines_df.withColumn("fields", evaluate_once(fields))
    with_header_df = split_df.withColumn(
        "from_last", evaluate_once(F.reverse(header_names))
    )
    field_exprs = ", ".join(
        f"""get(fields, size(from_last) - int(nullif(array_position(from_last, '{header}'), 0)))
            AS {name}"""
        for name, header in EXPORT_HEADERS.items()
    )
    return with_header_df.withColumn(
        "record", evaluate_once(F.expr(f"struct({field_exprs})"))
    ).select("*", "record.*")


def _split_quoted_fields(column_name: str) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the line is malformed."""
    terminated_line = F.concat(column_name, F.lit("\t"))
    return F.when(
        ~F.contains(column_name, F.lit('"')), F.split(column_name, "\t")
    ).when(
        terminated_line.rlike(rf"\A(?:(?:{_QUOTED_FIELD})\t)*+\z"),
        F.regexp_extract_all(terminated_line, F.lit(rf"({_QUOTED_FIELD})\t")),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
