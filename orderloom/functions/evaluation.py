"""Control how often Spark evaluates an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` only once per row. A `select` can contain only one such column.

    Predicate pushdown inlines a column's expression into every downstream filter that references
    it. Generators are not inlined, so wrapping an expensive expression, such as a scan of long
    text, in a single-row generator prevents repeated evaluation.
    """
    return F.explode(F.array(expr))
