from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from orderloom import Store
from orderloom.schemas import PRICE_TYPE
from orderloom.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    release_scratch,
    scratch_folder,
)
from orderloom.sources.csv_files import read_csv
from orderloom.sources.store import MissingTableError
from tests.support import collect_multiset, make_df, collect_rows


def reopen_store(store):
    return Store(store.spark, store.root)


def test_overwrite_preserves_snapshot_of_open_reader(spark, store):
    store.write("numbers", spark.range(3))
    reader = reopen_store(store)
    store.write("numbers", spark.range(1))
    assert (
        reader.read("numbers").count(),
        reopen_store(store).read("numbers").count(),
    ) == (3, 1)


def test_failed_and_unpublished_writes_are_not_visible(spark, store):
    store.write("numbers", spark.range(3))
    store.stage("others", spark.range(1))
    with pytest.raises(PySparkException):
        store.write("numbers", spark.range(100).selectExpr("1 DIV (id - 99) AS id"))
    assert reopen_store(store).read("numbers").count() == 3
    with pytest.raises(MissingTableError):
        reopen_store(store).read("others")


def test_replaced_and_unpublished_folders_are_listed_as_unused(spark, store):
    assert store.unused_folders() == []
    store.write("numbers", spark.range(3))
    unused_folders = store.folders("numbers") + store.locate(
        store.stage("others", spark.range(1))
    )
    store.write("numbers", spark.range(1))
    assert store.unused_folders() == [f"file:{folder}" for folder in unused_folders]


def test_conflicting_write_from_stale_writer_is_rejected(spark, store):
    stale_writer = reopen_store(store)
    store.write("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        stale_writer.write("numbers", spark.range(5))
    assert reopen_store(store).read("numbers").count() == 3


def test_reopened_store_loads_latest_version(spark, store):
    version = store.stage("numbers", spark.range(1))
    for version_number in range(20):
        store.publish({"numbers": version.noting(edition=version_number)})
        assert reopen_store(store).version("numbers").notes == {
            "edition": version_number
        }


@pytest.mark.parametrize("format", ["csv", "tsv"])
def test_arbitrary_text_round_trips_through_delimited_files(spark, store, format):
    tokens = [
        '"',
        ",",
        "\t",
        "\n",
        "\r",
        "\\",
        " ",
        "#",
        "NA",
        "null",
        "𝐙",
        "\0",
        "\ufeff",
    ]
    texts = [
        "".join(text) for size in (1, 2, 3) for text in product(tokens, repeat=size)
    ]
    schema = {"first": "string", "price": PRICE_TYPE, "day": "date", "last": "string"}
    rows = [
        (text, Decimal("0.0001"), date.min, text) for text in [*texts, "x" * 100_000]
    ]
    stored_df = store.write(
        "texts", make_df(spark, schema, [*rows, ("", None, None, None)]), format
    )
    assert collect_multiset(stored_df) == Counter([*rows, (None,) * 4])


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,x\n"])
def test_read_csv_rejects_mismatched_header_or_malformed_value(
    spark, tmp_path, content
):
    (tmp_path / "wrong.csv").write_text(content)
    with pytest.raises(Exception, match="wrong.csv"):
        read_csv(spark, [str(tmp_path)], "a bigint, b bigint").collect()


def test_release_scratch_removes_only_its_own_checkpoint_subdirectory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    (checkpoint_dir / "theirs").touch()
    scratch_dir = Path(scratch_folder(spark, "any")).parent
    assert collect_rows(materialize(spark.range(1), "numbers")) == [(0,)]
    assert scratch_dir.parent == checkpoint_dir and scratch_dir.exists()
    release_scratch()
    assert (checkpoint_dir / "theirs").exists() and not scratch_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "any")
