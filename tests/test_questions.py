"""Test English-to-SQL translation by checking query results. All questions here are synthetic."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from orderloom.assistant import queries
from orderloom.assistant.console import StatementRejected, create_flat_console
from orderloom.assistant.replies import clean_sql
from orderloom.assistant.translate import translate_questions
from orderloom.schemas import FLAT_ORDERS, SQL_REPLIES
from orderloom.sources.folder import read_table
from tests.support import collect_multiset, make_df, collect_rows

SALES_ROWS = [
    (
        "Al Ng",
        "Cork",
        "Val d'Or",
        "Upper Kess",
        "Tea",
        "Drinks",
        "2.5",
        4,
        date(2022, 3, 1),
    ),
    (
        "Al Ng",
        "Cork",
        "Val d'Or",
        "Upper Kess",
        "Jam",
        "Food",
        "1",
        -1,
        date(2023, 7, 1),
    ),
    ("Bo Li", "Bath", "Kess", "Isles", "Tea", "Drinks", "3", 10, date(2023, 6, 30)),
    ("Cy Do", "Bath", "kess ", "Isles", "Jam", "Food", "1", 2, date(2023, 6, 1)),
    (
        "Di Wu",
        "Oban",
        "Dorn and Vesk",
        "Isles",
        "Oil",
        "Food",
        "2",
        1,
        date(2021, 12, 31),
    ),
    (None, None, None, None, "Oil", "Food", "2000", 2, None),
]

EXPECTED_ANSWERS = {
    # Measures and grouping.
    "Show me sales by region.": [("Isles", 34), ("Upper Kess", 9), (None, 4000)],
    "total sales of all customers": [(4043,)],
    "How much revenue did we make in total?": [(4043,)],
    "  how many orders in 2023?? ": [(3,)],
    "How many customers ordered prior to 2023?": [(2,)],
    "a breakdown of number of different products by category": [
        ("Drinks", 1),
        ("Food", 2),
    ],
    "customers per city in Val d'Or": [("Cork", 1)],
    "average order value by month in 2023": [
        (date(2023, 6, 1), 16),
        (date(2023, 7, 1), -1),
    ],
    "mean unit price in the category Drinks per year": [(2022, 2.5), (2023, 3)],
    "units per year and category since 2023": [(2023, "Drinks", 10), (2023, "Food", 1)],
    "highest price and number of orders per year in Isles": [
        (2021, 2, 1),
        (2023, 3, 2),
    ],
    "How many returns were there in each quarter?": [(date(2023, 7, 1), 1)],
    "revenue month by month since July 2023": [(date(2023, 7, 1), -1)],
    "revenue in June 2023 by weekday": [("Friday", 30), ("Thursday", 2)],
    # Filters.
    "units of Tea sold in 2022": [(4,)],
    "revenue in Kess": [(30,)],
    "REVENUE IN KESS": [(32,)],
    "revenue in Upper Kess": [(9,)],
    "turnover in Dorn and Vesk or in Kess between 2021 and 2023": [(32,)],
    "sales outside the Isles region": [(9,)],
    "sales for Food outside Kess and Val d'Or": [(4,)],
    "revenue not in Kess": [(13,)],
    "sales in 2022 and in 2023": [(41,)],
    "sales in 2021 and 2023 together": [(33,)],
    "sales from 2021 to 2022": [(12,)],
    "sales from March 2022 onwards": [(41,)],
    "How much did Al Ng spend in the first quarter of 2022?": [(10,)],
    "sales to Bo Li in Q2 2023": [(30,)],
    "order line count by region, excluding returns": [
        ("Isles", 3),
        ("Upper Kess", 1),
        (None, 1),
    ],
    # Thresholds on aggregates.
    "categories with revenue above 4,000": [("Food", 4003)],
    "Which cities had more than 2 in sales before 2023?": [("Cork", 10)],
    # Rankings.
    "Which region has the highest sales?": [("Isles", 34)],
    "best customer": [("Bo Li", 30)],
    "our three biggest customers": [
        ("Bo Li", 30),
        ("Al Ng", 9),
        ("Cy Do", 2),
        ("Di Wu", 2),
    ],
    "top 1 customers per region": [("Bo Li", "Isles", 30), ("Al Ng", "Upper Kess", 9)],
    "top product by units within each category": [
        ("Tea", "Drinks", 14),
        ("Oil", "Food", 3),
    ],
    "top 2 products by lowest price": [("Jam", 1), ("Oil", 2)],
    "the two cheapest products": [("Jam", 1), ("Oil", 2)],
    "the product with the highest price in 2023": [("Tea", 3)],
    "Which category has the highest minimum price?": [("Drinks", 2.5)],
    "bottom city by number of order lines": [("Oban", 1)],
    "Which category had the most orders?": [("Food", 4)],
    # Distinct values.
    "every city we ship to": [("Bath",), ("Cork",), ("Oban",), (None,)],
}
UNSUPPORTED_QUESTIONS = [
    "sales and returns by region",
    "sales in Isles or Val d'Or",
    "sales in Isles or in 2022",
    "sales outside 2022",
    "top 3 customers and products",
    "orders per customer id",
    "profit for each product",
    "delete all orders before 2022",
    "sales by country, then drop the table",
    "sales'; DROP TABLE orders",
    "sales @0",
    "",
    None,
]


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        (row[0], "", *row[1:6], "", Decimal(row[6]), *row[7:]) for row in SALES_ROWS
    ]
    return make_df(spark, FLAT_ORDERS, rows)


@pytest.fixture(scope="module")
def console(orders):
    return create_flat_console(orders)


@pytest.fixture(scope="module")
def statements(spark, orders):
    questions_df = make_df(
        spark,
        {"question": "string"},
        [(text,) for text in [*EXPECTED_ANSWERS, *UNSUPPORTED_QUESTIONS]],
    )
    return dict(
        collect_rows(translate_questions(questions_df, orders), "question", "sql_text")
    )


@pytest.mark.parametrize("question", EXPECTED_ANSWERS)
def test_generated_sql_returns_expected_rows(statements, console, question):
    assert statements[question]
    assert collect_multiset(console.query(statements[question])) == Counter(
        EXPECTED_ANSWERS[question]
    )


def test_unsupported_and_ambiguous_questions_produce_no_sql(statements):
    assert [
        question for question in UNSUPPORTED_QUESTIONS if statements[question]
    ] == []


def test_translation_falls_back_to_history_then_model(spark, orders):
    def stub_model(prompts):
        assert all("product_category_description" in prompt for prompt in prompts)
        replies = {
            "Is it odd?": "```sql\nSELECT 'odd';```",
            "tidy up": "DELETE FROM orders",
        }
        return [replies[prompt.rpartition("Question: ")[2]] for prompt in prompts]

    replies = ["SELECT id FROM orders"] * 3 + ["SELECT 2", "sql SELECT 2;", "SELECT 3"]
    log_entries = [
        (text, reply) for text in ("show margin", "all cities") for reply in replies
    ]
    history_df = make_df(
        spark, SQL_REPLIES, [(0, datetime(2024, 1, 1), *entry) for entry in log_entries]
    )
    question_rows = [
        ("Margin, please",),
        ("all cities",),
        ("Is it odd?",),
        ("tidy up",),
    ]
    questions_df = make_df(spark, {"question": "string"}, question_rows)
    assert set(
        collect_rows(
            translate_questions(
                questions_df, orders, history=history_df, model=stub_model
            )
        )
    ) == {
        ("Margin, please", "SELECT 2", "history"),
        ("all cities", "SELECT DISTINCT city FROM orders", "phrasebook"),
        ("Is it odd?", "SELECT 'odd'", "model"),
        ("tidy up", None, None),
    }


def test_generated_sql_results_match_held_out_replies(spark, medium_dir):
    replies_df, orders = (
        read_table(spark, medium_dir, name) for name in ("sql_replies", "flat_orders")
    )
    generated_df = queries.english_to_sql(spark, medium_dir).filter(
        "origin = 'phrasebook'"
    )
    pair_counts = collect_multiset(
        generated_df.join(replies_df, "reply_id"), "sql_text", clean_sql("reply")
    )
    most_common_replies = {
        sql: reply for (sql, reply), _ in reversed(pair_counts.most_common())
    }
    # Drop nulls because logged replies include null groups in rankings and generated SQL does not.
    run_query = create_flat_console(orders.dropna()).query
    match_count = 0
    for generated_sql, logged_sql in most_common_replies.items():
        try:
            actual_df, expected_df = run_query(generated_sql), run_query(logged_sql)
        except StatementRejected:
            continue
        expected_col = expected_df.columns[-1]
        actual_col = (
            expected_col if expected_col in actual_df.columns else actual_df.columns[-1]
        )
        assert collect_multiset(actual_df, actual_col) == collect_multiset(
            expected_df, expected_col
        )
        match_count += sum(
            count for (sql, _), count in pair_counts.items() if sql == generated_sql
        )
    assert match_count > 0.7 * replies_df.count()


def test_most_questions_without_a_reply_are_translated(spark, medium_dir):
    translated_df = queries.translate_sales_questions(spark, medium_dir)
    assert translated_df.selectExpr("count(sql_text) / count(*)").first()[0] > 0.8
