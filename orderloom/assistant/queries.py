"""Ad-hoc SQL and assistant queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.assistant.answers import execute_replies
from orderloom.assistant.console import (
    create_flat_console,
    create_model_console,
    preview,
    row_counts,
)
from orderloom.assistant.replies import audit_replies, clean_sql
from orderloom.assistant.translate import translate_questions
from orderloom.schemas import ORDER_DETAIL
from orderloom.scratch import scratch_store
from orderloom.sources.folder import read_model, read_table, read_text_table
from orderloom.sources.stored_model import to_stored

SALES_BY_REGION = """
    SELECT region, CAST(SUM(product_unit_price * quantity_ordered) AS DOUBLE) AS total_sales
    FROM orders
    GROUP BY region
"""

YEARLY_SALES_BY_REGION_AND_CATEGORY = """
    WITH bought AS (
        SELECT CustomerID, ProductCategory, CAST(YEAR(OrderDate) AS BIGINT) AS Year,
               COUNT(*) AS OrderLines, SUM(ProductUnitPrice * QuantityOrdered) AS Amount
        FROM OrderDetail
        JOIN Product USING (ProductID)
        JOIN ProductCategory USING (ProductCategoryID)
        GROUP BY ALL
    )
    SELECT Region, ProductCategory, Year, COUNT(*) AS Customers, SUM(OrderLines) AS OrderLines,
           CAST(ROUND(SUM(Amount), 2) AS DOUBLE) AS Total
    FROM bought
    JOIN Customer USING (CustomerID)
    JOIN Country USING (CountryID)
    JOIN Region USING (RegionID)
    GROUP BY ALL
"""


def sql_flat_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the flat table with SQL for billed sales by region."""
    return create_flat_console(read_table(spark, data_dir, "flat_orders")).query(
        SALES_BY_REGION
    )


def sql_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the model with SQL for yearly sales and customer counts by region and category."""
    return create_model_console(read_model(spark, data_dir)).query(
        YEARLY_SALES_BY_REGION_AND_CATEGORY
    )


def clean_generated_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned SQL statement that would be executed for each logged reply."""
    replies_df = read_text_table(spark, data_dir, "sql_replies")
    return replies_df.select("reply_id", clean_sql("reply").alias("sql_text"))


def audit_generated_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of replies that violate the assistant's rules."""
    return audit_replies(read_table(spark, data_dir, "sql_replies"))


def answer_generated_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and execute each logged reply against the flat table and return the outcomes."""
    replies_df = read_text_table(spark, data_dir, "sql_replies")
    orders_df = read_table(spark, data_dir, "flat_orders")
    return execute_replies(replies_df, orders_df, scratch_store(spark)).drop(
        "result_path", "error"
    )


def english_to_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each logged question to a validated SELECT, or null. Ignores logged replies."""
    questions_df = read_table(spark, data_dir, "sql_replies").select(
        "reply_id", "question"
    )
    return translate_questions(questions_df, read_table(spark, data_dir, "flat_orders"))


def translate_sales_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each unanswered question to a validated SELECT, or null."""
    questions_df = read_table(spark, data_dir, "sales_questions")
    return translate_questions(questions_df, read_table(spark, data_dir, "flat_orders"))


def preview_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 order lines in booking order."""
    order_lines_df = read_table(spark, data_dir, "order_details")
    return preview(to_stored(order_lines_df, ORDER_DETAIL.columns), "OrderID")


def count_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the fact table and the flat table."""
    table_names = ("order_details", "flat_orders")
    return row_counts({name: read_table(spark, data_dir, name) for name in table_names})
