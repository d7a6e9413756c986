"""Parse unquoted CSV files, mapping fields by position and validating their types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.evaluation import evaluate_once
from orderloom.functions.packed import VALID_PRICE_PATTERN
from orderloom.schemas import PRICE_TYPE
from orderloom.scratch import materialize
from orderloom.sources.store import Store
from orderloom.sources.text_lines import open_data_lines

# Validation regex for each supported numeric type.
_PATTERNS = {
    "bigint": " *+[0-9]{1,18} *+",
    "double": VALID_PRICE_PATTERN,
    PRICE_TYPE: VALID_PRICE_PATTERN,
}


def parse_typed_lines(lines_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse data lines into typed `columns` and add a rejection `reason`, null for valid lines."""
    fields = F.col("fields")
    reason = F.when(F.size(fields) != len(columns), "wrong_field_count")
    typed_columns = {}
    for index, (name, data_type) in enumerate(columns.items()):
        raw_value = F.get(fields, index)
        typed_columns[name] = raw_value.try_cast(data_type)
        if data_type != "string":
            reason = reason.when(
                ~raw_value.rlike(rf"\A{_PATTERNS[data_type]}\z"), f"bad_{name}"
            )
    split_df = lines_df.withColumn("fields", evaluate_once(F.split("line_text", ",")))
    return split_df.withColumns({**typed_columns, "reason": reason}).drop("fields")


def load_typed_csv(
    path: str, columns: Mapping[str, str], view_name: str, store: Store
) -> DataFrame:
    """Create or replace the temporary view `view_name` from the files at `path`.

    Headers and empty lines are skipped. Lines that do not match `columns` are written to the
    `<view_name>_quarantine` table in `store`, with their file name, line number and reason.
    """
    with open_data_lines(store.spark, path) as raw_df:
        parsed_df = parse_typed_lines(raw_df, columns).drop("header", "record_no")
        rejected_text = F.expr("IF(reason IS NULL, NULL, line_text)")
        lines_df = materialize(
            parsed_df.withColumn("line_text", rejected_text), "figures"
        )
    validation_df = lines_df.select("file_name", "line_no", "line_text", "reason")
    store.write(f"{view_name}_quarantine", validation_df.filter("reason IS NOT NULL"))
    lines_df.filter("reason IS NULL").select(*columns).createOrReplaceTempView(
        view_name
    )
    return store.spark.table(view_name)
