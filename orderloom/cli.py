"""Load, check and report on sales data with Spark."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.assistant.answers import execute_replies
from orderloom.assistant.console import (
    SqlConsole,
    StatementRejected,
    create_flat_console,
)
from orderloom.assistant.translate import translate_questions
from orderloom.catalog import QUERIES
from orderloom.plans import (
    append_export,
    database_load,
    denormalize,
    flatten,
    merge_customers,
    merge_feed,
    normalize,
)
from orderloom.plans.customer_reports import serve_reports
from orderloom.plans.report_pack import publish_report_pack
from orderloom.quality.faults import RejectedInputError
from orderloom.quality.integrity import IntegrityError, require_integrity
from orderloom.reports.sales import CUSTOMER_REPORTS
from orderloom.scratch import release_scratch
from orderloom.session import build_session
from orderloom.sources.database import Database, TableExists
from orderloom.sources.folder import stream_files
from orderloom.sources.store import MissingTableError, Store
from orderloom.sources.stored_model import QUARTERLY_SALES, open_model
from orderloom.sources.upsert import compact
from orderloom.streaming import runner
from orderloom.streaming.feed import FeedLateness, RegionSales, ValidatedFeed
from orderloom.streaming.lines import LongestGaps, TopCustomers
from orderloom.streaming.records import CustomerOrders, FlatOrders

MAX_DISPLAY_ROWS = 50

_INPUT_ERRORS = (
    RejectedInputError,
    IntegrityError,
    StatementRejected,
    MissingTableError,
    TableExists,
    TimeoutError,
    AnalysisException,
)

# Streaming job name -> (job class, input schema, whether it needs the model for lookups).
_STREAMS = {
    "flat-orders": (FlatOrders, schemas.EXPORT_RECORDS, False),
    "customer-orders": (CustomerOrders, schemas.EXPORT_RECORDS, False),
    "validated-feed": (ValidatedFeed, schemas.ORDER_FEED, True),
    "feed-lateness": (FeedLateness, schemas.ORDER_FEED, False),
    "region-sales": (RegionSales, schemas.ORDER_FEED, True),
    "top-customers": (TopCustomers, schemas.ORDER_DETAIL.columns, True),
    "longest-gaps": (LongestGaps, schemas.ORDER_DETAIL.columns, False),
}

_OPTIONS = {
    "--input": {"required": True, "help": "file, folder or pattern to read"},
    "--store": {"required": True, "help": "folder of the table store"},
    "--output": {"required": True, "help": "folder to publish to"},
    "--strict": {
        "action": "store_true",
        "help": "fail instead of setting records aside",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the whole result here instead of showing it",
    },
    "--settings": {
        "required": True,
        "help": "JSON file with url, options and connections",
    },
    "--table": {
        "default": flatten.FLAT_TABLE,
        "help": "name of the table in the database",
    },
    "--replace": {
        "action": "store_true",
        "help": "drop what an earlier load left in the database",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session, then clean up its intermediate tables."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    try:
        return execute(spark, args)
    finally:
        release_scratch()


def execute(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command. On an input error, print a one-line message and return status 1."""
    try:
        args.command(spark, args)
    except _INPUT_ERRORS as error:
        print("error:", str(error).strip().partition("\n")[0], file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, using each handler's docstring as its subcommand's help text."""
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command("normalize", _normalize, "--input", "--store", "--strict")
    add_command("flatten", _flatten, "--input", "--store", "--strict").add_argument(
        "--quoted-header", action="store_true", help="header names may be in quotes"
    )
    add_command("load-flat", _load_flat, "--store").add_argument(
        "--input", help="default: from flatten"
    )
    add_command("denormalize", _denormalize, "--store")
    add_command("export", _export, "--store", "--output")
    add_command(
        "to-database", _to_database, "--store", "--settings", "--table", "--replace"
    )
    add_command(
        "model-to-database", _model_to_database, "--store", "--settings", "--replace"
    )
    read_parser = add_command(
        "from-database", _from_database, "--store", "--settings", "--table"
    )
    read_parser.add_argument(
        "--split-by", default='"order_date"', help="column that divides the read"
    )
    read_parser.add_argument(
        "--condition",
        action="append",
        help="instead, one read per condition; repeatable",
    )
    add_command("append", _append, "--input", "--store")
    add_command("merge-customers", _merge_customers, "--input", "--store")
    add_command("merge-feed", _merge_feed, "--input", "--store")
    add_command("audit", _audit, "--store")
    add_command("tables", _list_tables, "--store")
    add_command("unused", _list_unused_folders, "--store")
    add_command("compact", _compact, "--store")
    report_parser = add_command("report", _report, "--store", "--output")
    report_parser.add_argument("report", choices=CUSTOMER_REPORTS)
    customer_group = report_parser.add_mutually_exclusive_group(required=True)
    customer_group.add_argument("--customer", help="a full name")
    customer_group.add_argument(
        "--customers", help="a Parquet table with the column customer_name"
    )
    add_command("reports", _reports, "--store", "--output").add_argument(
        "--customer",
        action="append",
        default=[],
        help="a full name to report on; repeatable",
    )
    add_command("sql", _sql, "--store", "--save").add_argument("text")
    add_command("ask", _ask, "--store", "--save").add_argument("question")
    add_command(
        "answer", _execute_replies, "--input", "--store", "--output"
    ).add_argument(
        "--time-limit",
        type=float,
        help="seconds after which a statement fails the whole job",
    )
    stream_parser = add_command("stream", _stream, "--input", "--output")
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--store", help="store with the model, for jobs that look things up"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    query_parser = add_command("query", _query, "--save")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "--data", required=True, help="data folder with one Parquet table per name"
    )
    return parser


def _normalize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load packed export files into the six tables of the model."""
    normalize.normalize_export_files(spark, args.input, args.store, strict=args.strict)
    store = Store(spark, args.store)
    _write_or_show(normalize.summarize_build(store))
    _print_quarantine_count(store, normalize.QUARANTINE)


def _flatten(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write packed export files as CSV files with one row per order line."""
    row_count = flatten.flatten_export_files(
        spark,
        args.input,
        args.store,
        strict=args.strict,
        quoted_header=args.quoted_header,
    )
    store = Store(spark, args.store)
    print(f"{row_count} rows written to", *store.folders(flatten.FLAT_FILES))
    _print_quarantine_count(store, flatten.QUARANTINE)


def _load_flat(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load flat CSV files into the orders table."""
    store = Store(spark, args.store)
    paths = [args.input] if args.input else store.folders(flatten.FLAT_FILES)
    print(f"{flatten.load_flat_files(paths, store).count()} rows loaded")


def _denormalize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Denormalize the model into the orders table."""
    store = Store(spark, args.store)
    store.write(flatten.FLAT_TABLE, denormalize.denormalize(open_model(store)))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pack the model into tab-separated export files."""
    output_store = Store(spark, args.output)
    denormalize.export_model(open_model(Store(spark, args.store)), output_store)
    print(*output_store.folders(denormalize.EXPORT_FILES))


def _to_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the orders table into a relational database."""
    database = _load_database_config(args.settings)
    orders_df = Store(spark, args.store).read(flatten.FLAT_TABLE)
    (database.replace if args.replace else database.write)(orders_df, args.table)


def _model_to_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the six tables of the model, with their keys, into a relational database."""
    database = _load_database_config(args.settings)
    store = Store(spark, args.store)
    database_load.load_model(open_model(store), database, store, replace=args.replace)
    _write_or_show(database_load.database_figures(database, store))


def _from_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the orders table with a table from a relational database."""
    partition_options = (
        {"conditions": args.condition}
        if args.condition
        else {"split_by": args.split_by}
    )
    orders_df = _load_database_config(args.settings).read(
        spark, table=args.table, **partition_options
    )
    Store(spark, args.store).write(flatten.FLAT_TABLE, orders_df)


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append Parquet export records to all six tables of the model, keeping existing ids."""
    records_df = _read_parquet(spark, args.input, schemas.EXPORT_RECORDS)
    store = Store(spark, args.store)
    print(
        f"{append_export.append_export(records_df, store).count()} lines come from this export"
    )
    _print_quarantine_count(store, append_export.QUARANTINE)


def _merge_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert customers from Parquet export records, keeping existing ids."""
    records_df = _read_parquet(spark, args.input, schemas.EXPORT_RECORDS)
    store = Store(spark, args.store)
    _write_or_show(
        merge_customers.merge_customers(records_df, store).groupBy("outcome").count()
    )
    _print_quarantine_count(store, merge_customers.QUARANTINE)


def _merge_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert Parquet feed messages into the order lines and the quarterly totals."""
    store = Store(spark, args.store)
    if QUARTERLY_SALES not in store:
        merge_feed.store_quarterly_sales(store)
    result = merge_feed.merge_feed(
        _read_parquet(spark, args.input, schemas.ORDER_FEED), store
    )
    print(
        f"{result.changed_lines.count()} lines and {result.moved_totals.count()} totals changed"
    )
    _print_quarantine_count(store, merge_feed.QUARANTINE)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the model's keys and required values."""
    require_integrity(open_model(Store(spark, args.store)))
    print("no violations")


def _list_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a store's tables and their current file locations."""
    store = Store(spark, args.store)
    for name in sorted(store.tables):
        merge_key = ", ".join(store.tables[name].key)
        title = (
            f"{name} (later folders replace rows by {merge_key}; see compact)"
            if merge_key
            else name
        )
        print(title, *store.folders(name), sep="\n    ")


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders in a store that no current table references."""
    for folder in Store(spark, args.store).unused_folders():
        print(folder)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact each table modified by merges into a single folder."""
    compact(Store(spark, args.store))


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one customer report as CSV files, for one name or a table of names."""
    if args.customers:
        names_df = _read_parquet(spark, args.customers, {"customer_name": "string"})
    else:
        names_df = spark.sql("SELECT :name AS customer_name", {"name": args.customer})
    requests_df = names_df.withColumn("report", F.lit(args.report))
    output_store = Store(spark, args.output)
    _write_or_show(
        serve_reports(open_model(Store(spark, args.store)), requests_df, output_store)
    )
    if args.report in output_store:
        print(*output_store.folders(args.report))


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the eleven sales reports as CSV files."""
    model = open_model(Store(spark, args.store))
    _write_or_show(publish_report_pack(model, Store(spark, args.output), args.customer))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one read-only query on a store's tables, including quarantine tables."""
    store = Store(spark, args.store)
    tables = {name: store.read(name) for name in store.tables if name.isidentifier()}
    if not tables:
        raise MissingTableError(store.root, "to query")
    _write_or_show(SqlConsole(tables).query(args.text), args.save)


def _ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer an English question about orders, showing the SQL used."""
    orders_df = Store(spark, args.store).read(flatten.FLAT_TABLE)
    question_df = spark.sql("SELECT :text AS question", {"text": args.question})
    sql_text = translate_questions(question_df, orders_df).first().sql_text
    if sql_text is None:
        raise StatementRejected("the question was not understood")
    print(sql_text)
    _write_or_show(create_flat_console(orders_df).query(sql_text), args.save)


def _execute_replies(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Parquet log of machine-generated SQL replies against the orders table."""
    replies_df = _read_parquet(spark, args.input, schemas.SQL_REPLIES)
    orders_df = Store(spark, args.store).read(flatten.FLAT_TABLE)
    outcomes_df = execute_replies(
        replies_df, orders_df, Store(spark, args.output), args.time_limit
    )
    _write_or_show(outcomes_df.groupBy("status").count())


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files available in a folder, or keep it running."""
    job_class, schema, needs_model = _STREAMS[args.job]
    inputs = [stream_files(spark, args.input, schema)]
    if needs_model:
        if not args.store:
            raise SystemExit(f"error: {args.job} needs --store")
        inputs.append(open_model(Store(spark, args.store)))
    runner.run(spark, job_class(args.output).writers(*inputs), args.every)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the predefined queries on a data folder."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.save)


def _read_parquet(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def _load_database_config(config_path: str) -> Database:
    return Database(**json.loads(Path(config_path).read_text(encoding="utf-8")))


def _print_quarantine_count(store: Store, table_name: str) -> None:
    if row_count := store.read(table_name).count():
        print(f"{row_count} set aside in the table {table_name}")


def _write_or_show(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
