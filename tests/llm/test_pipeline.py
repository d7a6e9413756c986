"""Tests for the corpus pipeline and the behavior shared by all corpus queries."""

from inspect import getmembers, isfunction

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm import queries
from orderloom.llm.documents import deduplicate_by_id
from orderloom.scratch import materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_adversarial_df,
    make_edge_case_rows,
    make_prose,
    write_data_folder,
)
from tests.support import collect_rows

QUERIES = [
    function
    for _, function in getmembers(queries, isfunction)
    if function.__module__ == queries.__name__ and function is not queries.read_table
]
ITEM = make_prose("item", 30)
FOOTER = "\nMade-up footer of a site."
ROWS = [
    *((n, make_prose(n) + FOOTER) for n in range(12)),
    *((n, make_prose("much copied")) for n in range(20, 32)),
    (40, make_prose("original", 200)),
    (41, replace_random_words(make_prose("original", 200), 1, 2)),
    (50, make_prose(50) + " " + ITEM),
    (60, make_prose(60).upper()),
]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, [], [(1, ITEM)])
    long_doc_id = make_edge_case_rows()[-1][0]
    docs = make_adversarial_df(spark, ROWS + make_edge_case_rows()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected_removals = [
        {None, 60, *range(9000, long_doc_id)},
        set(range(21, 32)),
        {41},
        {50},
    ]
    for (name, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_removals):
        output_df = materialize(stage(spark, docs, data_dir), name)
        assert output_df.dtypes == docs.dtypes
        removed_rows = set(collect_rows(docs, "doc_id")) - set(
            collect_rows(output_df, "doc_id")
        )
        assert {doc_id for (doc_id,) in removed_rows} == expected_ids
        docs = output_df
    assert collect_rows(docs.filter(F.col("text").contains(FOOTER)), "doc_id") == [(0,)]
    assert docs.filter("n_chars != length(text)").isEmpty()
    packed_df = corpus_pipeline.best_fit_packing(spark, docs, data_dir)
    assert sorted(collect_rows(packed_df.filter("piece = 0"), "doc_id")) == sorted(
        collect_rows(docs, "doc_id")
    )


def test_run_packs_retained_documents(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, ROWS, [(1, ITEM)])
    )
    assert sorted(collect_rows(packed_df, "doc_id")) == [
        (doc_id,) for doc_id in (*range(12), 20, 40)
    ]


def test_deduplicate_by_id_keeps_max_text(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    assert sorted(collect_rows(deduplicate_by_id(documents(spark, rows)))) == [
        (1, "b"),
        (2, None),
    ]


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_data_folder(tmp_path, [])).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_single_null_text_returns_one_row(spark, tmp_path, query):
    assert (
        len(
            query(
                spark, write_data_folder(tmp_path, [(7, None)], labels=[(7, 1)])
            ).collect()
        )
        == 1
    )
