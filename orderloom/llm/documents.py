"""Spark expressions for documents, words and folds, shared by all corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_DELIMITER = r"[\x20\x09-\x0D]+"
FOLDS = 5


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(doc_id(), text().alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`, keeping the row whose text sorts last.

    The duplicate check reads only the id column; text is shuffled only if duplicates exist.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if (
        valid_docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return valid_docs
    window = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.to_json("row")
    )
    ranked = valid_docs.select(F.struct("*").alias("row")).withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked.filter("rank = 1").select("row.*")


def in_fold(fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo `FOLDS` equals `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        fold
    )


def lower_ascii(column: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(column, ascii_uppercase, ascii_lowercase)


def split_words(column: Column, delimiter: str = WORD_DELIMITER) -> Column:
    """Split on the `delimiter` regex and drop empty strings."""
    return F.array_remove(F.split(column, delimiter), "")


def run_boundaries(positions: Column) -> Column:
    """Return the start and exclusive end of each consecutive run: [1, 2, 3, 7] -> [1, 4, 7, 8]."""
    shifted = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, shifted)
    ends = F.array_except(shifted, positions)
    return F.sort_array(F.concat(starts, ends))
