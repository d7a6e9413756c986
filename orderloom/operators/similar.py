"""Fuzzy matching of strings at edit distance 1, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.scratch import materialize


def find_one_edit_pairs(
    df: DataFrame, column: str, blocking_key: Sequence[str] = ()
) -> DataFrame:
    """Return pairs `text_a` < `text_b` that share a `blocking_key` and differ by one code point.

    Strings in `df` must be unique within each block. A string of n characters has 2n + 1 patterns,
    each with a wildcard replacing a character or inserted at one position. Two different strings
    share a pattern if and only if they are one insertion, deletion or substitution apart. Joining
    on patterns therefore yields only true pairs, and spreads a large block over one join key per
    pattern.
    """
    with_ids = df.select(
        *blocking_key,
        F.col(column).alias("text"),
        F.monotonically_increasing_id().alias("id"),
    )
    texts = materialize(with_ids, "texts")
    wildcards = texts.withColumn(
        "hole", F.expr("explode(sequence(0, 2 * length(text)))")
    )
    affixes = F.expr("left(text, int(hole / 2))"), F.expr(
        "substr(text, int((hole + 1) / 2) + 1)"
    )
    # Spark does not know that patterns far outnumber strings, and might broadcast them.
    patterns = wildcards.select(F.xxhash64(*blocking_key, *affixes), "id").hint("merge")
    candidates = patterns.toDF("pattern", "a").join(
        patterns.toDF("pattern", "b"), "pattern"
    )
    # Repeated letters produce duplicate pairs. Pattern hashes can collide, so verify each match.
    return (
        candidates.filter("a < b")
        .select("a", "b")
        .distinct()
        .join(texts.toDF(*blocking_key, "one", "a"), "a")
        .join(texts.toDF(*blocking_key, "other", "b"), [*blocking_key, "b"])
        .filter("levenshtein(one, other, 1) = 1")
        .selectExpr(
            *blocking_key,
            "least(one, other) AS text_a",
            "greatest(one, other) AS text_b",
        )
    )
