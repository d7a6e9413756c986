"""Helpers for building small test corpora. All words, texts and benchmark items are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderloom.sqlfiles import sql_for
from tests.support import collect_multiset, make_df

DOCUMENTS = {"doc_id": "bigint", "text": "string"}
ITEMS = {"item_id": "bigint", "text": "string"}

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "row rank count words lines line key document carried shard slot order number score kept "
    "n_words n_dropped keep_runs failures label votes node size item bin length _block a.b"
).split() + ["two words"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "ONE",
    "two words",
    "ÄRGER İstanbul ß 😀 no break em 　 wide\x85next\x00nul",
    "it's <|endoftext|> here,  and\r\nthere . 12,5\n\n\nend  ",
    "x" * 5000,
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_prose(seed, num_words=120):
    """Generate sentences of synthetic words mixed with English stop words."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(["the", "of", "and", "in"]) if rng.random() < 0.3 else word
        words.append({0: word.capitalize(), 11: word + "."}.get(i % 12, word))
    return " ".join(words)


def replace_random_words(text, seed, num_edits):
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows(first_id=9000):
    """Return rows for the edge-case texts and one very long text, with IDs from `first_id`."""
    return list(enumerate([*EDGE_CASE_TEXTS, make_prose("long", 60_000)], first_id))


def documents(spark, rows, num_partitions=3):
    return make_df(spark, DOCUMENTS, rows).repartition(num_partitions)


def make_adversarial_df(spark, rows):
    """Build a DataFrame from `rows`, adding duplicates, a null ID and conflicting column names.

    The first row is duplicated, and its ID is also reused with a lexicographically smaller text.
    """
    extra_rows = [rows[0], (rows[0][0], " lesser text"), (None, "no id")]
    extra_cols = {
        name: F.when(F.col("doc_id") % 2 == 0, "clash") for name in CONFLICTING_COLUMNS
    }
    return documents(spark, [*rows, *extra_rows]).withColumns(extra_cols)


def write_data_folder(data_dir, rows, items=(), labels=()):
    tables = {
        "documents": (rows, {"doc_id": pa.int64(), "text": pa.string()}),
        "benchmark": (items, {"item_id": pa.int64(), "text": pa.string()}),
        "labels": (labels, {"doc_id": pa.int64(), "toxic": pa.int32()}),
    }
    for name, (table_rows, columns) in tables.items():
        records = [dict(zip(columns, row)) for row in table_rows]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir, name="documents", columns=("doc_id", "text")):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def assert_query_matches_sql(query, spark, data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    expected = connection.sql(sql_for(query))
    result = query(spark, data_dir)
    assert result.columns == expected.columns
    assert collect_multiset(result) == Counter(expected.fetchall())
