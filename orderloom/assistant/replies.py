"""Clean and audit raw replies from a language model prompted for a single SELECT statement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import WHITESPACE_CHARS, strip_whitespace

# ID columns that models hallucinate; none of them exist in the flat table.
ID_COLUMNS = ("id", "order_id", "customer_id", "product_id")

_WORD = "[A-Za-z0-9_]"


def clean_sql(reply: Column | str) -> Column:
    """Strip code fences, the `sql` tag and trailing semicolons; rewrite COUNT(id) to COUNT(*)."""
    text = strip_whitespace(F.replace(F.replace(reply, F.lit("```sql")), F.lit("`")))
    text = F.regexp_replace(
        text, rf"(?i)\A(?:sql [{WHITESPACE_CHARS}]*+)?(?:sql\n)?", ""
    )
    text = strip_whitespace(F.regexp_extract(text, r"(?s)\A.*[^;]", 0))
    return F.regexp_replace(text, r"(?:COUNT|count)\(id\)", "COUNT(*)")


def audit_replies(replies_df: DataFrame) -> DataFrame:
    """Count raw replies that violate each prompt rule, per day. A reply may violate several."""
    has_id_column = F.col("reply").rlike(
        f"(?i)(?<!{_WORD})(?:{'|'.join(ID_COLUMNS)})(?!{_WORD})"
    )
    has_word = F.coalesce("reply", F.lit("")).rlike(_WORD)
    is_select = F.regexp_substr("reply", F.lit(f"{_WORD}+")).rlike(
        r"(?i)\A(?:select|with)\z"
    )
    return replies_df.groupBy(F.to_date("asked_at").alias("asked_on")).agg(
        F.count("*").alias("replies"),
        F.count_if(~has_word).alias("wordless"),
        F.count_if(F.col("reply").contains("```")).alias("fenced"),
        F.count_if(has_id_column).alias("with_id"),
        F.count_if(has_word & ~is_select).alias("not_plain_select"),
    )
