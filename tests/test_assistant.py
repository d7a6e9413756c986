"""Tests for the SQL assistant. All questions and model replies in this file are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.errors import AnalysisException

from orderloom.assistant import queries
from orderloom.assistant.answers import execute_replies
from orderloom.assistant.console import StatementRejected, create_flat_console
from orderloom.assistant.statements import try_statements
from orderloom.schemas import FLAT_ORDERS, SQL_REPLIES
from orderloom.session import session_settings
from orderloom.sqlfiles import sql_for
from tests.support import collect_multiset, connect_duckdb, make_df, collect_rows


@pytest.fixture(scope="module")
def orders(spark):
    lines = [
        ("Al Ng", "Cork", "Val d'Or", "Upper Kess", "Tea", "2.5", 4, date(2022, 3, 1)),
        ("Al Ng", "Cork", "Val d'Or", "Upper Kess", "Jam", "1", -1, date(2023, 7, 1)),
        ("Bo Li", "Bath", "Kess", "Isles", "Tea", "3", 10, date(2023, 6, 30)),
        ("Cy Do", "Bath", "kess ", "Isles", "Jam", "1", 2, date(2023, 6, 1)),
    ]
    rows = [
        (
            name,
            "",
            city,
            country,
            region,
            product,
            "Food",
            "",
            Decimal(price),
            quantity,
            order_date,
        )
        for name, city, country, region, product, price, quantity, order_date in lines
    ]
    return make_df(spark, FLAT_ORDERS, rows)


@pytest.fixture(scope="module")
def console(spark, orders):
    spark.range(3).write.saveAsTable("payroll")
    spark.range(3).createGlobalTempView("secrets")
    spark.range(3).createTempView("private")
    return create_flat_console(orders)


def create_sql_replies_df(spark, exchanges):
    rows = [
        (reply_id, datetime(2024, 1, 1), *exchange)
        for reply_id, exchange in enumerate(exchanges)
    ]
    return make_df(spark, SQL_REPLIES, rows)


@pytest.mark.parametrize(
    "text",
    [
        "SELECT COUNT(*) FROM orders;",
        "-- all; of them\nSELECT COUNT(*) FROM Orders o /* DROP */ -- done",
        "WITH payroll AS (SELECT '; DELETE' FROM orders) SELECT COUNT(*) FROM payroll",
        "(SELECT (SELECT COUNT(*) FROM orders AS `a.b`))",
        "SELECT COUNT(*) FROM orders WHERE city != '\nSubqueryAlias x.y\n'",
    ],
)
def test_executes_single_queries(console, text):
    assert collect_rows(console.query(text)) == [(4,)]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "RESET",
        "DROP TABLE payroll",
        "SELECT 1; DROP TABLE payroll",
        "WITH x AS (SELECT 1) INSERT INTO payroll SELECT * FROM x",
        "FROM orders INSERT OVERWRITE TABLE payroll SELECT 1",
        "BEGIN DROP TABLE payroll; END",
        "EXECUTE IMMEDIATE 'DROP TABLE payroll'",
        "SET spark.sql.runSQLOnFiles = true",
        "SELECT 1) UNION (SELECT 2",
        "SELECT * FROM payroll",
        "SELECT * FROM orders WHERE EXISTS (SELECT 1 FROM IDENTIFIER('pay' || 'roll'))",
        "SELECT * FROM global_temp.secrets",
        "WITH x AS (SELECT (SELECT MAX(id) FROM payroll)) SELECT * FROM x",
        "SELECT * FROM orders, LATERAL (SELECT id FROM payroll WHERE id = quantity_ordered)",
    ],
)
def test_rejects_disallowed_statements_without_executing(spark, console, text):
    with pytest.raises(StatementRejected):
        console.query(text)
    assert spark.table("payroll").count() == 3


def test_detects_disallowed_tables_when_plan_string_is_truncated(
    spark, orders, console
):
    text = (
        "SELECT quantity_ordered FROM orders UNION ALL " * 5 + "SELECT id FROM payroll"
    )
    with session_settings(spark, {"spark.sql.maxPlanStringLength": "100"}):
        with pytest.raises(StatementRejected, match="payroll"):
            create_flat_console(orders).query(text)


def test_console_propagates_errors_and_blocks_external_access(console, small_dir):
    for source in (
        "orders WHERE id = 1",
        "private",
        f"parquet.`{small_dir}/flat_orders.parquet`",
    ):
        with pytest.raises(AnalysisException):
            console.query(f"SELECT * FROM {source}")
    with pytest.raises(Exception, match="disabled in this console"):
        console.query(
            "SELECT JAVA_METHOD('java.lang.System', 'getenv', 'HOME')"
        ).collect()
    assert collect_rows(console.query("SELECT '${env:HOME}'")) == [("${env:HOME}",)]


def test_arguments_are_bound_as_values(console):
    text = "SELECT COUNT(*) FROM orders WHERE country = :country"
    assert collect_rows(console.query(text, {"country": "Val d'Or"})) == [(2,)]


def test_outcome_for_each_reply_type(spark, store, orders):
    null_metrics = (None, None, None)
    parquet_unsafe_columns = "NULL, 1.5 AS a, 2 AS A, make_interval(1), array()"
    expected = {
        ("q", "```sql\nSELECT city, COUNT(id) FROM orders GROUP BY city;```"): (
            "ok",
            2,
            2,
            4,
        ),
        ("q", f"SELECT {parquet_unsafe_columns} FROM orders"): ("ok", 4, 5, 6),
        ("q", "SELECT struct(), array(struct()), struct(1 a, 2 a) FROM orders"): (
            "ok",
            4,
            3,
            None,
        ),
        ("q", "SELECT 4611686018427387904 FROM orders ORDER BY city"): (
            "ok",
            4,
            1,
            2.0**64,
        ),
        ("q", "/* two */ (VALUES (1), (2))"): ("ok", 2, 1, 3),
        ("q", "from orders select quantity_ordered"): ("ok", 4, 1, 15),
        ("q", "SELECT * FROM orders WHERE false"): ("ok", 0, 11, None),
        ("q", "SELECT city FROM orders ORDER BY city LIMIT 3"): ("ok", 3, 1, None),
        ("q", "SELECT 1 / (quantity_ordered - 2) FROM orders"): (
            "failed",
            *null_metrics,
        ),
        ("q", "SELECT raise_error('late') FROM range(2)"): ("failed", *null_metrics),
        ("q", "SELECT profit FROM orders"): ("failed", *null_metrics),
        ("q", "DELETE FROM orders"): ("failed", *null_metrics),
        ("q", " "): ("failed", *null_metrics),
        ("q", None): ("skipped", *null_metrics),
        (" \n", "SELECT 1"): ("skipped", *null_metrics),
        (None, "SELECT 1"): ("skipped", *null_metrics),
    }
    outcomes = (
        execute_replies(create_sql_replies_df(spark, expected), orders, store)
        .orderBy("reply_id")
        .collect()
    )
    assert [tuple(outcome)[1:5] for outcome in outcomes] == list(expected.values())
    assert all(
        bool(outcome.error) == (outcome.status == "failed") for outcome in outcomes
    )
    stored_df = spark.read.parquet(outcomes[0].result_path)
    assert sorted(collect_rows(stored_df)) == [("Bath", 2), ("Cork", 2)]


def test_statement_timeout_fails_job_instead_of_reply(spark, store, orders):
    slow_query = "SELECT MAX(xxhash64(id)) FROM range(0, 1000000000000000, 1, 1)"
    with pytest.raises(TimeoutError):
        execute_replies(
            create_sql_replies_df(spark, [("q", slow_query)]),
            orders,
            store,
            time_limit=2,
        )
    assert not store.tables


def test_logged_reply_outcomes_match_duckdb(spark, small_dir):
    connection = connect_duckdb(small_dir)
    connection.sql("CREATE VIEW orders AS SELECT * FROM flat_orders")

    def get_expected_outcome(question, text):
        if text is None or not (question or "").strip():
            return "skipped", None, None, None
        try:
            result = connection.sql(f"SELECT * FROM ({text.rstrip(';')})")
            rows = result.fetchall()
        except duckdb.Error:
            return "failed", None, None, None
        columns = [
            [value for value in column if value is not None] for column in zip(*rows)
        ]
        totals = [
            sum(values)
            for values in columns
            if values and isinstance(values[0], int | Decimal)
        ]
        return (
            "ok",
            len(rows),
            len(result.columns),
            float(totals[0]) if totals else None,
        )

    from_clause = (
        f"({sql_for(queries.clean_generated_sql)}) JOIN sql_replies USING (reply_id)"
    )
    replies = connection.sql(
        f"SELECT reply_id, question, sql_text FROM {from_clause}"
    ).fetchall()
    expected = {
        (reply_id, *get_expected_outcome(*exchange)): 1
        for reply_id, *exchange in replies
    }
    assert collect_multiset(queries.answer_generated_sql(spark, small_dir)) == expected


def test_each_distinct_statement_runs_once_across_chunks(spark):
    executed = []
    statements_df = spark.range(60).selectExpr("string(id % 6) AS sql_text")
    outcomes_df = try_statements(
        statements_df, lambda text: executed.append(text) or {}, {}, chunk_size=3
    )
    assert sorted(executed) == list("012345") and outcomes_df.count() == 6
