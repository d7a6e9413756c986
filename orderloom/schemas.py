"""Schemas and keys for all tables that the library reads or writes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

PRICE_TYPE = "decimal(18,4)"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def to_stored_name(column: str) -> str:
    """Convert a model column name to its SQL-facing form, e.g. `customer_id` to `CustomerID`."""
    return "".join(
        "ID" if word == "id" else word.capitalize() for word in column.split("_")
    )


@dataclass(frozen=True, eq=False)
class ModelTable:
    """Definition of a table in the sales model.

    `name` is the table name in a store and in SQL; `source` is its name in a data folder. The
    first column is the primary key, and each parent's primary key is included as a foreign key.
    """

    name: str
    source: str
    columns: Mapping[str, str]
    parents: tuple[ModelTable, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def lineage(self) -> set[ModelTable]:
        """This table and every table it references, directly or transitively."""
        return {self}.union(*(parent.lineage for parent in self.parents))


REGION = ModelTable(
    "Region", "model_regions", {"region_id": "bigint", "region": "string"}
)
COUNTRY = ModelTable(
    "Country",
    "model_countries",
    {"country_id": "bigint", "country": "string", "region_id": "bigint"},
    (REGION,),
)
CUSTOMER = ModelTable(
    "Customer",
    "model_customers",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "address": "string",
        "city": "string",
        "country_id": "bigint",
    },
    (COUNTRY,),
)
CATEGORY = ModelTable(
    "ProductCategory",
    "model_categories",
    {
        "product_category_id": "bigint",
        "product_category": "string",
        "product_category_description": "string",
    },
)
PRODUCT = ModelTable(
    "Product",
    "model_products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "product_unit_price": PRICE_TYPE,
        "product_category_id": "bigint",
    },
    (CATEGORY,),
)
ORDER_DETAIL = ModelTable(
    "OrderDetail",
    "order_details",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "order_date": "date",
        "quantity_ordered": "bigint",
    },
    (CUSTOMER, PRODUCT),
)
MODEL_TABLES = (REGION, COUNTRY, CUSTOMER, CATEGORY, PRODUCT, ORDER_DETAIL)


def with_parents(tables: Iterable[ModelTable]) -> list[ModelTable]:
    """Return `tables` and all their ancestors in dependency order, parents first."""
    required_tables = set().union(*(table.lineage for table in tables))
    return [table for table in MODEL_TABLES if table in required_tables]


# Maps packed record fields to their header names in export files. The typo in the quantity
# header is intentional: it matches the source system.
EXPORT_HEADERS = {
    "customer_name": "Name",
    "address": "Address",
    "city": "City",
    "country": "Country",
    "region": "Region",
    "product_name": "ProductName",
    "product_category": "ProductCategory",
    "product_category_description": "ProductCategoryDescription",
    "product_unit_price": "ProductUnitPrice",
    "quantity_ordered": "QuantityOrderded",
    "order_date": "OrderDate",
}
RECORD_FIELDS = tuple(EXPORT_HEADERS)
SCALAR_FIELDS = RECORD_FIELDS[:5]
LIST_FIELDS = RECORD_FIELDS[5:]

FLAT_ORDERS = dict.fromkeys(RECORD_FIELDS, "string") | {
    "product_unit_price": PRICE_TYPE,
    "quantity_ordered": "bigint",
    "order_date": "date",
}
EXPORT_RECORDS = {"record_no": "bigint"} | dict.fromkeys(RECORD_FIELDS, "string")
ORDER_FEED = {
    "message_id": "bigint",
    "sent_at": "timestamp_ntz",
    **ORDER_DETAIL.columns,
}
TEXT_LINES = {"line_no": "bigint", "file_name": "string", "line_text": "string"}
SQL_REPLIES = {
    "reply_id": "bigint",
    "asked_at": "timestamp_ntz",
    "question": "string",
    "reply": "string",
}
SALES_QUESTIONS = {"question_id": "bigint", "question": "string"}
QUARTERLY_FIGURES = {
    "Quarter": "string",
    "Year": "bigint",
    "CustomerID": "bigint",
    "Total": PRICE_TYPE,
}
