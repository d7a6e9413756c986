import csv
import gzip
import re
from collections import Counter
from decimal import Decimal
from itertools import product

import pytest

from orderloom.schemas import QUARTERLY_FIGURES
from orderloom.scratch import materialize
from orderloom.session import session_settings
from orderloom.sources.exports import read_literal_export, read_quoted_export
from orderloom.sources.text_lines import open_data_lines
from orderloom.sources.typed_csv import load_typed_csv
from tests.support import collect_multiset, collect_rows


def read_data_lines(spark, path):
    with open_data_lines(spark, path) as lines_df:
        return materialize(lines_df, "lines")


def build_expected_lines(file_name, lines):
    data_lines = [
        (line_no, text) for line_no, text in enumerate(lines, 1) if text and line_no > 1
    ]
    return [
        (file_name, line_no, record_no, lines[0], text)
        for record_no, (line_no, text) in enumerate(data_lines, 1)
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, ending):
    files = {
        "a.tsv": [
            "head",
            *("" if n % 7 == 0 else f"é {n}" for n in range(400)),
            "head",
            "x" * 900,
        ],
        "b c+%41.tsv": ["", *[""] * 700, " ", "last"],
        "long.tsv": ["h" * 900, "only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(ending.join(lines).encode())
    (tmp_path / "empty.tsv").touch()
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "256",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, small_split_conf):
        actual = collect_multiset(read_data_lines(spark, str(tmp_path)))
    assert actual == Counter(
        row for file in files.items() for row in build_expected_lines(*file)
    )


@pytest.mark.parametrize("room", [2**20, 0])
def test_line_text_is_shuffled_only_when_offsets_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, capsys, as_on_a_cluster, room
):
    monkeypatch.setattr("orderloom.operators.joins.BROADCAST_BYTES", room)
    (tmp_path / "a").write_text("head\n\nx\n")
    with open_data_lines(spark, str(tmp_path)) as lines_df:
        assert collect_rows(lines_df) == build_expected_lines("a", ["head", "", "x"])
        lines_df.explain("formatted")
    exchange_inputs = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert any("line_text" in columns for columns in exchange_inputs) == (room == 0)


def test_line_numbering_fails_when_input_splits_change(spark, tmp_path):
    (tmp_path / "a").write_text("line\n" * 500)
    with open_data_lines(spark, str(tmp_path)) as lines_df:
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
            with pytest.raises(Exception, match="split anew"):
                lines_df.collect()


def test_file_names_are_relative_to_input_path(spark, tmp_path):
    for month in ("jan", "feb"):
        (tmp_path / month).mkdir()
        (tmp_path / month / "data.gz").write_bytes(
            gzip.compress(f"head\n{month}\n".encode())
        )

    def read_rows(path):
        lines_df = read_data_lines(spark, f"{tmp_path}/{path}")
        return sorted(collect_rows(lines_df, "file_name", "line_text"))

    assert (
        read_rows("")
        == read_rows("*/data.gz")
        == [("feb/data.gz", "feb"), ("jan/data.gz", "jan")]
    )
    assert read_rows("jan/data.gz") == [("data.gz", "jan")]


def test_part_files_are_read_as_one_file_in_numeric_order(spark, tmp_path):
    partition_dir = tmp_path / "file_name=big.tsv"
    partition_dir.mkdir()
    for part_no, text in {8: "head\na\n", 9: "\nb\n", 10: "c\n"}.items():
        (partition_dir / f"part-{part_no}").write_text(text)
    expected = build_expected_lines("big.tsv", ["head", "a", "", "b", "c"])
    assert collect_multiset(read_data_lines(spark, str(tmp_path))) == Counter(expected)


def test_fields_are_mapped_by_per_file_header(spark, tmp_path):
    (tmp_path / "1").write_text('Name\tCity\n""Al ""Ng"\t"a\tb"\nBo\n')
    (tmp_path / "2").write_text(
        "City\tOther\tName\tname\tCity\nlost\tx\t Cy\ty\tCork\n"
    )
    records_df = read_literal_export(spark, str(tmp_path))
    expected = [('Al ""Ng', "a", ""), ("Bo", "", ""), (" Cy", "Cork", "")]
    assert collect_multiset(records_df, "customer_name", "city", "region") == Counter(
        expected
    )


def test_quoted_export_parsing_matches_strict_csv_reader(spark, tmp_path):
    def parse_with_csv_reader(line):
        try:
            [fields] = csv.reader([line], delimiter="\t", strict=True)
        except csv.Error:
            return True, line, None, None
        return False, None, *(field or None for field in [*fields, ""][:2])

    # Cover all short strings of quotes, tabs, backslashes and spaces; many are deliberately malformed.
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('"\t\\ ', repeat=length)
    ]
    lines.append('"' + 'a""\t' * 30_000 + '"\tb')
    (tmp_path / "export").write_text("\n".join(["Name\tCity", *lines]))
    records_df = read_quoted_export(spark, str(tmp_path)).orderBy("record_no")
    actual = collect_rows(
        records_df, "malformed", "malformed_line", "customer_name", "city"
    )
    assert actual == [parse_with_csv_reader(line) for line in lines]


def test_quoted_header_option_controls_header_unquoting(spark, tmp_path):
    (tmp_path / "1").write_text('"a\tb"\t"Name"\tCity\nx\t"Al Ng"\tCork\tBath\n')
    (tmp_path / "2").write_text('Name\tCity\t"\nBo Li\tOban\n')

    def read_records(quoted_header):
        records_df = read_quoted_export(
            spark, str(tmp_path), quoted_header=quoted_header
        )
        return collect_rows(
            records_df.orderBy("file_name"), "malformed", "customer_name", "city"
        )

    assert read_records(True) == [(False, "Al Ng", "Cork"), (False, None, None)]
    assert read_records(False) == [(False, None, "Bath"), (False, "Bo Li", "Oban")]


def test_typed_csv_replaces_view_and_quarantines_invalid_lines(spark, store, tmp_path):
    path = tmp_path / "figures.csv"
    path.write_text(
        "any header\nQ1, 2020 ,7,-1.5\n\nQ2,2020,7\nQ3,20x0,7,1\n,1,2,3\nQ4,1,2,1e3\n"
    )
    for _ in range(2):
        load_typed_csv(str(path), QUARTERLY_FIGURES, "figures", store)
    loaded_df = spark.table("figures")
    assert sorted(collect_rows(loaded_df)) == [
        ("", 1, 2, 3),
        ("Q1", 2020, 7, Decimal("-1.5")),
    ]
    assert sorted(
        collect_rows(store.read("figures_quarantine"), "line_no", "reason")
    ) == [
        (4, "wrong_field_count"),
        (5, "bad_Year"),
        (7, "bad_Total"),
    ]
