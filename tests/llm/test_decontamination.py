import pytest

from orderloom.llm import queries
from orderloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    ITEMS,
    assert_query_matches_sql,
    documents,
    make_adversarial_df,
    make_edge_case_rows,
    make_prose,
    write_data_folder,
)
from tests.support import make_df, collect_rows

QUESTION = [f"q{n}" for n in range(20)]
BENCHMARK = [
    (10, " ".join(QUESTION)),
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:18])),
    (2, "Two, words!"),
    (3, "one"),
    (4, "so " * 15),
    (5, "a b c d e f g"),
    (6, None),
    (7, "?!"),
    (None, "nameless item"),
]
ROWS = [
    (1, "before " + "-".join(QUESTION).upper() + "\nafter " + " ".join(QUESTION[:13])),
    (2, " ".join(QUESTION[:12])),
    (3, " ".join([*QUESTION[:12], "other", *QUESTION[13:]])),
    (4, " ".join(reversed(QUESTION))),
    (5, make_prose(1, 247) + " " + " ".join(QUESTION[7:])),
    (6, make_prose(1, 248) + " " + " ".join(QUESTION[7:])),
    (7, "so " * 12),
    (8, "so " * 40),
    (9, "b c d e f g a b c d e f"),
    (10, "A b c d e f g. Nameless item"),
]


def test_reports_spans_item_ids_and_contamination_flag(spark):
    result = find_contamination(
        documents(spark, ROWS), make_df(spark, ITEMS, BENCHMARK)
    ).collect()
    first_doc = next(row for row in result if row.doc_id == 1)
    assert (first_doc.n_words, first_doc.n_hit, first_doc.item_ids) == (
        35,
        33,
        ["10", "9"],
    )
    assert [(span.start, span.end) for span in first_doc.spans] == [(1, 21), (22, 35)]
    assert {row.doc_id for row in result if row.n_hit} == {1, 5, 6, 8, 10}
    assert {row.doc_id for row in result if row.contaminated} == {1, 5, 8, 10}


@pytest.mark.parametrize(("containment", "hit"), [(0.9, [1, 3]), (1.0, [1])])
def test_lower_containment_threshold_lengthens_prefix(spark, containment, hit):
    docs = documents(spark, ROWS[:4])
    benchmark = make_df(spark, ITEMS, BENCHMARK[:1])
    result = find_contamination(
        docs, benchmark, shingle_words=1, containment=containment
    )
    assert (
        sorted(
            doc_id
            for (doc_id,) in collect_rows(result.filter("contaminated"), "doc_id")
        )
        == hit
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = make_adversarial_df(spark, ROWS[1:] + make_edge_case_rows())
    clean_docs = drop_contaminated(docs, make_df(spark, ITEMS, BENCHMARK))
    assert clean_docs.dtypes == docs.dtypes
    clean_ids = {doc_id for doc_id, _ in ROWS[1:] + make_edge_case_rows()} - {
        5,
        8,
        10,
        9004,
        9005,
        9006,
    }
    assert sorted(collect_rows(clean_docs, "doc_id")) == [
        (doc_id,) for doc_id in sorted(clean_ids)
    ]


def test_query_matches_sql(spark, medium_dir):
    assert_query_matches_sql(queries.decontamination, spark, medium_dir)


def test_saturated_prefilter_does_not_change_results(
    spark, tmp_path, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr("orderloom.llm.joins.FILTER_BLOCKS", 1)
    data_dir = write_data_folder(tmp_path, ROWS + make_edge_case_rows(), BENCHMARK)
    assert_query_matches_sql(queries.decontamination, spark, data_dir)


def test_empty_benchmark_produces_no_matches(spark, tmp_path):
    assert_query_matches_sql(
        queries.decontamination, spark, write_data_folder(tmp_path, ROWS)
    )
