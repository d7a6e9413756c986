import json

import pyarrow.parquet as pq
import pytest

from orderloom import Store
from orderloom.cli import build_parser, execute
from orderloom.schemas import EXPORT_RECORDS
from orderloom.streaming.feed import ValidatedFeed
from tests.example import EXAMPLE_LINES, INVALID_LINES, write_export
from tests.support import make_arrow_table, make_record


@pytest.fixture
def command(spark, capsys):
    def run(*args, status=0):
        assert execute(spark, build_parser().parse_args(list(map(str, args)))) == status
        captured = capsys.readouterr()
        return (captured.out + captured.err).replace(" ", "")

    return run


def test_export_files_to_reports_end_to_end(spark, command, tmp_path, awkward_dir):
    export_path = write_export(tmp_path / "data.tsv", EXAMPLE_LINES + INVALID_LINES)
    store_args = ["--store", tmp_path / "store"]
    assert "hasnotable" in command("audit", *store_args, status=1)
    assert "bad_date" in command(
        "normalize", "--input", export_path, *store_args, "--strict", status=1
    )
    normalize_output = command("normalize", "--input", export_path, *store_args)
    assert "|OrderDetail|6|6|1|" in normalize_output and "2setaside" in normalize_output
    assert "|Mono|" in command(
        "sql", *store_args, "SELECT customer_name FROM model_quarantine"
    )
    assert "UNRESOLVED_COLUMN" in command(
        "sql", *store_args, "SELECT Profit FROM Product", status=1
    )
    manifest = command(
        "reports", *store_args, "--output", tmp_path / "pack", "--customer", "Bo Li"
    )
    assert "|customer_total|1|62.5|" in manifest
    report_args = [*store_args, "--output", tmp_path / "one"]
    assert "|written|1|62.5|" in command(
        "report", "customer_total", *report_args, "--customer", "Bo Li"
    )
    names = make_arrow_table({"customer_name": "string"}, [("Bo Li",), ("Nobody",)])
    pq.write_table(names, tmp_path / "names")
    report_output = command(
        "report",
        "customer_order_lines",
        *report_args,
        "--customers",
        tmp_path / "names",
    )
    assert "|62.5|" in report_output and "|Nobody|NULL|unknown_name|0|" in report_output
    assert set(Store(spark, str(tmp_path / "one")).tables) == {
        "customer_order_lines",
        "requests",
    }
    assert "export_tsv" in command(
        "export", *store_args, "--output", tmp_path / "export"
    )

    pq.write_table(
        make_arrow_table(EXPORT_RECORDS, [make_record(1, "New One")]),
        tmp_path / "new.parquet",
    )
    assert "|inserted|1|" in command(
        "merge-customers", "--input", tmp_path / "new.parquet", *store_args
    )
    assert "1linescome" in command(
        "append", "--input", tmp_path / "new.parquet", *store_args
    )
    feed_args = ["--input", f"{awkward_dir}/order_feed*"]
    assert not command("merge-feed", *feed_args, *store_args).startswith("0")
    assert command("merge-feed", *feed_args, *store_args).startswith("0lines")
    command("compact", *store_args)
    assert "noviolations" in command("audit", *store_args)
    command(
        "stream",
        "validated-feed",
        *feed_args,
        *store_args,
        "--output",
        tmp_path / "stream",
    )
    assert ValidatedFeed(str(tmp_path / "stream")).read(spark).count() == 150

    command("denormalize", *store_args)
    counts_match_sql = (
        "SELECT COUNT(*) = (SELECT COUNT(*) FROM orders) FROM OrderDetail"
    )
    assert "|true|" in command("sql", *store_args, counts_match_sql)
    assert "notasinglequery" in command(
        "sql", *store_args, "DROP VIEW orders", status=1
    )
    assert "quarterly_sales" in command("tables", *store_args)


def test_export_files_to_answers_via_jdbc_end_to_end(
    spark, command, tmp_path, small_dir
):
    export_path = write_export(tmp_path / "data.tsv", EXAMPLE_LINES)
    store_args = ["--store", tmp_path / "store"]
    assert "7rowswritten" in command("flatten", "--input", export_path, *store_args)
    assert "7rowsloaded" in command("load-flat", *store_args)
    settings_path = tmp_path / "database.json"
    settings_path.write_text(json.dumps({"url": "jdbc:derby:memory:cli;create=true"}))
    command("to-database", *store_args, "--settings", settings_path)
    assert "alreadyexists" in command(
        "to-database", *store_args, "--settings", settings_path, status=1
    )
    command("to-database", *store_args, "--settings", settings_path, "--replace")

    copy_args = ["--store", tmp_path / "copy"]
    command("from-database", *copy_args, "--settings", settings_path)
    predicate_args = [
        f'--condition="quantity_ordered" {operator} 2' for operator in ("<", ">=")
    ]
    command("from-database", *copy_args, "--settings", settings_path, *predicate_args)
    assert "|BritishIsles|131.5000|" in command(
        "ask", *copy_args, "show sales by region"
    )
    assert "notunderstood" in command("ask", *copy_args, "will it rain", status=1)
    replies_path = tmp_path / "replies.parquet"
    pq.write_table(
        pq.read_table(f"{small_dir}/sql_replies.parquet").slice(0, 3), replies_path
    )
    command(
        "answer", "--input", replies_path, *copy_args, "--output", tmp_path / "answers"
    )
    assert Store(spark, str(tmp_path / "answers")).read("reply_outcomes").count() == 3


def test_builtin_query_saves_full_result(command, tmp_path, small_dir):
    command(
        "query",
        "preview_order_detail",
        "--data",
        small_dir,
        "--save",
        tmp_path / "result",
    )
    assert pq.read_table(tmp_path / "result").num_rows == 1000
