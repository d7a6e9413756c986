from datetime import date

import pytest
from pyspark.sql import functions as F

from orderloom.assistant.replies import clean_sql
from orderloom.functions import packed
from orderloom.functions.text import name_parts, normalize_text, strip_whitespace
from tests.support import make_df, collect_rows


def apply(spark, texts, *columns):
    df = make_df(spark, {"customer_name": "string"}, [(text,) for text in texts])
    results = collect_rows(df.withColumn("text", F.col("customer_name")), *columns)
    return {text: row if len(row) > 1 else row[0] for text, row in zip(texts, results)}


def test_date_pattern_accepts_exactly_the_valid_calendar_dates(spark):
    candidates_df = spark.range(10_000 * 14 * 33).selectExpr(
        "lpad(string(id DIV 462 * 10000 + id % 462 DIV 33 * 100 + id % 33), 8, '0') AS order_date"
    )
    valid_df = candidates_df.filter(
        packed.count_leading_valid_elements("order_date", packed.VALID_DATE_PATTERN)
        == 1
    )
    dates_df = valid_df.select(packed.typed_element("order_date"))
    assert tuple(
        dates_df.selectExpr("count(*)", "min(order_date)", "max(order_date)").first()
    ) == (
        date.max.toordinal(),
        date.min,
        date.max,
    )


def test_element_count_includes_empty_elements(spark):
    expected = {
        None: (1, 0),
        "": (1, 0),
        "1;": (2, 1),
        " +1 ;-2;x;3": (4, 2),
        "1\n;2": (2, 0),
    }
    leading_valid_count = packed.count_leading_valid_elements(
        "text", packed.VALID_QUANTITY_PATTERN
    )
    assert (
        apply(spark, list(expected), packed.element_count("text"), leading_valid_count)
        == expected
    )


@pytest.mark.parametrize(
    "pattern, element",
    [
        (packed.VALID_DATE_PATTERN, "20240229"),
        (packed.VALID_PRICE_PATTERN, " 1.25"),
        (packed.VALID_QUANTITY_PATTERN, "7"),
    ],
)
def test_detects_invalid_element_at_end_of_long_list(spark, pattern, element):
    text = ";".join([element] * 300_000 + ["?"])
    assert apply(
        spark, [text], packed.count_leading_valid_elements("text", pattern)
    ) == {text: 300_000}


def test_name_parts_splits_on_first_space(spark):
    expected = {"Zoe de Vries": ("Zoe", "de Vries"), " A": ("", "A"), "A  ": ("A", " ")}
    assert apply(spark, list(expected), *name_parts().values()) == expected


def test_normalize_text_changes_only_case_and_spaces(spark):
    expected = {"  AL   Ñg ": "al ñg", "\tA": "\ta", " ": "", None: None}
    assert apply(spark, list(expected), normalize_text("text")) == expected


def test_strip_whitespace_handles_all_unicode_whitespace(spark):
    texts = [f"{chr(code)}a{chr(code)}𝐙{chr(code)}" for code in range(0x3100)] + [
        "",
        " \n",
    ]
    assert apply(spark, texts, strip_whitespace("text")) == {
        text: text.strip() for text in texts
    }


def test_clean_sql_normalizes_llm_responses(spark):
    # Synthetic LLM responses.
    expected = {
        "```sql\nSELECT 1;\n```": "SELECT 1",
        "```SQL\nSELECT count(id) FROM orders;;```": "SELECT COUNT(*) FROM orders",
        "sql SELECT `city` FROM orders": "SELECT city FROM orders",
        "SELECT Count(id) FROM orders": "SELECT Count(id) FROM orders",
        "SELECT 1; ;": "SELECT 1;",
        "sql  sql\n SELECT 1": "SELECT 1",
        "sql\nsql SELECT 1": "sql SELECT 1",
        "sql \n": "sql",
        ";": "",
        "a" + " " * 200_000 + "b" + ";" * 200_000: "a" + " " * 200_000 + "b",
        None: None,
    }
    assert apply(spark, list(expected), clean_sql("text")) == expected
