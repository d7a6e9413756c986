from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from orderloom import Store
from orderloom.plans import flatten, normalize, queries
from orderloom.plans.denormalize import EXPORT_FILES, denormalize, export_model
from orderloom.plans.model_tables import with_parent_id
from orderloom.plans.report_pack import publish_report_pack
from orderloom.quality.faults import RejectedInputError
from orderloom.quality.integrity import IntegrityError, audit_model
from orderloom.reports.sales import SalesReports
from orderloom.schemas import COUNTRY, CUSTOMER, EXPORT_RECORDS, MODEL_TABLES, REGION
from orderloom.sources.folder import read_model
from orderloom.sources.stored_model import open_model
from tests.example import EXAMPLE_LINES, INVALID_LINES, write_export
from tests.support import collect_multiset, make_df, make_model, collect_rows


def create_export_records_df(spark, lines=EXAMPLE_LINES):
    rows = [(line_no, *line.split("|")) for line_no, line in enumerate(lines)]
    return make_df(spark, EXPORT_RECORDS, rows)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    example_dir = tmp_path_factory.mktemp("example")
    export_path = write_export(
        example_dir / "data.tsv", EXAMPLE_LINES + INVALID_LINES[:1]
    )
    normalize.normalize_export_files(spark, export_path, str(example_dir / "store"))
    return Store(spark, str(example_dir / "store"))


def test_example_export_produces_expected_tables(example):
    tables = {
        table.name: sorted(collect_rows(example.read(table.name)))
        for table in MODEL_TABLES
    }
    assert tables == {
        "Region": [(1, "Americas"), (2, "British Isles"), (3, "North America")],
        "Country": [(1, "Ireland", 2), (2, "UK", 2), (3, "USA", 3)],
        "Customer": [
            (1, "Al", "Ng", "2 Main St", "Austin", 3),
            (2, "Al", "Ng", "4 Oak Ave", "Boise", 3),
            (3, "Bo", "Li", "3 Quay Rd", "Cork", 1),
            (4, "Zoe", "de Vries", "1 Canal St", "Leeds", 2),
        ],
        "ProductCategory": [(1, "Drinks", "Hot"), (2, "Spreads", "Sweet")],
        "Product": [(1, "Jam", Decimal("1.15"), 2), (2, "Tea", Decimal("2.5"), 1)],
        "OrderDetail": [
            (1, 2, 2, date(2020, 3, 31), 4),
            (2, 3, 2, date(2021, 1, 10), 12),
            (3, 3, 2, date(2021, 1, 10), 13),
            (4, 4, 2, date(2020, 1, 5), 1),
            (5, 4, 1, date(2020, 1, 15), 50),
            (6, 4, 2, date(2020, 1, 25), 1),
        ],
    }
    assert collect_rows(
        example.read(normalize.QUARANTINE), "file_name", "line_no", "reason"
    ) == [("data.tsv", 6, "name_without_space,bad_quantity,bad_date")]


def test_example_export_produces_expected_reports(example):
    reports = SalesReports(open_model(example)).all(["Zoe de Vries", "No One"])
    country_ranks = [
        ("British Isles", "Ireland", 63, 1),
        ("British Isles", "UK", 63, 1),
        ("North America", "USA", 10, 1),
    ]
    assert {name: collect_rows(report()) for name, report in reports.items()} == {
        "customer_order_lines": [
            ("Zoe de Vries", "Tea", date(2020, 1, 5), 2.5, 1, 2.5),
            ("Zoe de Vries", "Jam", date(2020, 1, 15), 1.15, 50, 57.5),
            ("Zoe de Vries", "Tea", date(2020, 1, 25), 2.5, 1, 2.5),
        ],
        "customer_total": [("Zoe de Vries", 62.5)],
        "sales_by_customer": [("Bo Li", 62.5), ("Zoe de Vries", 62.5), ("Al Ng", 10)],
        "sales_by_region": [("British Isles", 125), ("North America", 10)],
        "sales_by_country": [("Ireland", 63), ("UK", 63), ("USA", 10)],
        "country_rank_in_region": country_ranks,
        "top_country_per_region": country_ranks,
        "quarterly_customer_sales": [
            ("Q1", 2020, 2, 10),
            ("Q1", 2020, 4, 63),
            ("Q1", 2021, 3, 63),
        ],
        "top_customers_per_quarter": [
            ("Q1", 2020, 4, 63, 1),
            ("Q1", 2020, 2, 10, 2),
            ("Q1", 2021, 3, 63, 1),
        ],
        "month_sales_rank": [("January", 127, 1), ("March", 10, 2)],
        "longest_order_gap": [
            (4, "Zoe", "de Vries", "UK", date(2020, 1, 15), date(2020, 1, 5), 10),
            (3, "Bo", "Li", "Ireland", date(2021, 1, 10), date(2021, 1, 10), 0),
        ],
    }


def test_customer_total_accepts_ids_and_names_without_double_counting(example):
    totals_df = SalesReports(open_model(example)).customer_total(
        1, 3, "Bo Li", 4, 2**40
    )
    assert sorted(collect_rows(totals_df)) == [("Bo Li", 62.5), ("Zoe de Vries", 62.5)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_report_files_preserve_sort_order(example, store):
    manifest_df = publish_report_pack(open_model(example), store, [])
    assert ("customer_total", 0, None) in collect_rows(manifest_df)
    [report_dir] = store.folders("sales_by_customer")
    files = [
        file.read_text().splitlines() for file in sorted(Path(report_dir).glob("*.csv"))
    ]
    assert {lines[0] for lines in files} == {"Name,Total"}
    rows = [line for lines in files for line in lines[1:]]
    assert rows == ["Bo Li,62.50", "Zoe de Vries,62.50", "Al Ng,10.00"]


@pytest.mark.parametrize(
    "load", [normalize.normalize_export_files, flatten.flatten_export_files]
)
def test_strict_load_reports_first_invalid_record_and_publishes_nothing(
    spark, store, tmp_path, load
):
    export_path = write_export(tmp_path / "data.tsv", EXAMPLE_LINES + INVALID_LINES)
    with pytest.raises(RejectedInputError, match="data.tsv, line_no 6: .*bad_quantity"):
        load(spark, export_path, store.root, strict=True)
    assert not Store(spark, store.root).tables


def test_failed_load_resumes_without_rewriting_completed_tables(
    spark, store, example, monkeypatch
):
    original_stage = Store.stage

    def fail_on_fact_table(self, name, df, *format):
        if name == "OrderDetail":
            original_stage(self, name, df.limit(1))
            raise ConnectionError
        return original_stage(self, name, df, *format)

    normalize.build_model(
        create_export_records_df(spark, EXAMPLE_LINES[:1]), store, tables=[REGION]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Store, "stage", fail_on_fact_table)
        normalize.build_model(create_export_records_df(spark), store)
    store = Store(spark, store.root)
    assert collect_rows(store.read("Region")) == [(1, "British Isles")]
    existing_dirs = set(Path(store.root).glob("*/*/"))

    normalize.build_model(create_export_records_df(spark), store)
    [new_dir] = set(Path(store.root).glob("*/*/")) - existing_dirs
    assert new_dir.parent.name == "OrderDetail"
    for table in MODEL_TABLES:
        assert collect_multiset(store.read(table.name)) == collect_multiset(
            example.read(table.name)
        )


def test_drafts_from_different_export_are_not_reused(spark, store, example):
    normalize.write_draft_tables(
        create_export_records_df(spark, EXAMPLE_LINES[::-1]), store, [REGION, COUNTRY]
    )
    normalize.build_model(create_export_records_df(spark), store, tables=[COUNTRY])
    assert collect_multiset(store.read("Country")) == collect_multiset(
        example.read("Country")
    )


def test_corrupt_draft_blocks_publishing(spark, store):
    normalize.write_draft_tables(create_export_records_df(spark), store, [REGION])
    metadata = store.version("draft:Region").notes
    corrupt_version = store.stage(
        "Region", store.read("draft:Region").filter("RegionID = 1")
    )
    store.publish({"draft:Region": corrupt_version.noting(**metadata)})
    with pytest.raises(IntegrityError, match="region_id: 3 against foreign_key"):
        normalize.build_model(create_export_records_df(spark), store, tables=[COUNTRY])
    assert "Country" not in store


def test_rebuild_drops_tables_with_stale_ids(spark, store):
    normalize.build_model(create_export_records_df(spark), store, tables=[CUSTOMER])
    normalize.build_model(
        create_export_records_df(spark, EXAMPLE_LINES[:1]), store, tables=[REGION]
    )
    assert set(store.tables) == {"Region", normalize.QUARANTINE}


def test_repeated_query_does_not_rebuild_model(spark, small_dir, monkeypatch):
    first_result = collect_rows(queries.export_to_region_sales(spark, small_dir))
    monkeypatch.delattr(normalize, "build_model")
    assert (
        collect_rows(queries.export_to_region_sales(spark, small_dir)) == first_result
    )


def test_parent_id_lookup_fails_on_orphan_row(spark, example):
    df = make_df(spark, {"region": "string"}, [("Americas",), ("Atlantis",)])
    with pytest.raises(Exception, match="no Region for .*Atlantis"):
        with_parent_id(df, open_model(example).regions, ["region"], REGION).collect()


def test_audit_counts_violations_per_constraint(spark):
    order_date = date(2020, 1, 1)
    model = make_model(
        spark,
        {
            "model_regions": [(1, ""), (1, None), (None, "x")],
            "model_countries": [(1, "a", 1), (2, "b", 0), (3, "c", 0), (4, "d", None)],
            "order_details": [
                (key, None, None, order_date, 1)
                for key in (-1, 63, 63, 63, 127, -65, 0)
            ],
        },
    )
    assert sorted(collect_rows(audit_model(model).filter("violations > 0"))) == [
        ("model_countries", "region_id", "foreign_key", 2),
        ("model_countries", "region_id", "not_null", 1),
        ("model_regions", "region", "not_null", 1),
        ("model_regions", "region_id", "not_null", 1),
        ("model_regions", "region_id", "primary_key", 1),
        ("order_details", "customer_id", "not_null", 7),
        ("order_details", "order_id", "primary_key", 2),
        ("order_details", "product_id", "not_null", 7),
    ]


def test_flatten_rerun_replaces_output_files(spark, store, tmp_path):
    for lines, expected_count in (
        (EXAMPLE_LINES * 2, 14),
        (EXAMPLE_LINES + INVALID_LINES, 7),
    ):
        export_path = write_export(tmp_path / "data.tsv", lines)
        assert (
            flatten.flatten_export_files(spark, export_path, store.root)
            == expected_count
        )
    store = Store(spark, store.root)
    assert sorted(
        collect_rows(store.read(flatten.QUARANTINE), "file_name", "line_no", "reason")
    ) == [
        ("data.tsv", 6, "bad_quantity,bad_date"),
        ("data.tsv", 7, "malformed_quoting"),
    ]
    [output_dir] = store.folders(flatten.FLAT_FILES)
    csv_text = "".join(file.read_text() for file in Path(output_dir).glob("*.csv"))
    assert (
        "Al Ng,4 Oak Ave,Boise,USA,Americas,Tea,Drinks,Hot,2.5000,4,2020-03-31\n"
        in csv_text
    )
    orders_df = flatten.load_flat_files([output_dir], store)
    [total] = orders_df.selectExpr("sum(product_unit_price * quantity_ordered)").first()
    assert total == Decimal("143.8")


@pytest.mark.usefixtures("as_on_a_cluster")
def test_export_and_flatten_round_trip_preserves_order_lines(spark, store, small_dir):
    model = read_model(spark, small_dir)
    records_df = export_model(model, store, lines_per_record=25).orderBy(
        "customer_id", "chunk_no"
    )
    quantities = [row.QuantityOrderded.split(";") for row in records_df.collect()]
    source_lines = model.lines.orderBy("customer_id", "order_id").collect()
    assert max(map(len, quantities)) == 25
    assert sum(quantities, []) == [str(line.quantity_ordered) for line in source_lines]

    [export_dir] = store.folders(EXPORT_FILES)
    flatten.flatten_export_files(spark, export_dir, store.root, strict=True)
    expected_df = denormalize(model).drop("order_id").replace("", None)
    assert collect_multiset(
        Store(spark, store.root).read(flatten.FLAT_FILES)
    ) == collect_multiset(expected_df)
