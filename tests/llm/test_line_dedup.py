import random
from collections import defaultdict

import pytest

from orderloom.llm import queries
from orderloom.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from orderloom.session import session_settings
from tests.llm.corpus import (
    assert_query_matches_sql,
    documents,
    make_adversarial_df,
    lower,
    make_edge_case_rows,
    write_data_folder,
)
from tests.support import CLUSTER_LIKE_CONF, collect_rows

# Use many range partitions and tiny Arrow batches so that equal hashes span the boundaries of both.
SMALL_BATCH_CONF = CLUSTER_LIKE_CONF | {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def make_docs_with_shared_lines():
    rng = random.Random(1)
    pool = [f"line {n}" for n in range(60)] + [
        "Everywhere",
        " everyWHERE\t\r",
        "",
        "É",
        "é",
    ] * 6
    return [
        (n, "\n".join(rng.choices(pool, k=rng.randint(1, 14)))) for n in range(-3, 90)
    ]


def brute_force_dedup(rows, min_documents, keep_first):
    def normalize_line(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    occurrences_by_line = defaultdict(list)
    for doc_id, text in sorted(rows):
        for i, line in enumerate((text or "").split("\n")):
            occurrences_by_line[normalize_line(line)].append((doc_id, i))
    dropped = {
        occurrence
        for line, occurrences in occurrences_by_line.items()
        if line and len({doc_id for doc_id, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        retained_lines = [
            line for i, line in enumerate(lines) if (doc_id, i) not in dropped
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def run_line_dedup(docs, *settings):
    result = apply_bitmaps(docs, build_keep_bitmaps(docs, *settings))
    return sorted(
        collect_rows(result, "document.doc_id", "document.text", "n_lines", "n_dropped")
    )


@pytest.mark.parametrize("settings", [(8, False), (8, True), (1, True)])
def test_deduplicates_across_partition_and_batch_boundaries(spark, settings):
    rows = make_docs_with_shared_lines()
    with session_settings(spark, SMALL_BATCH_CONF):
        assert run_line_dedup(documents(spark, rows), *settings) == list(
            brute_force_dedup(rows, *settings)
        )


def test_bitmaps_are_run_length_encoded(spark):
    docs = documents(spark, [(1, "a\nx\nx\nb\nc\nx\nd"), (2, "x"), (3, "own\nown")])
    assert sorted(collect_rows(build_keep_bitmaps(docs, 2))) == [
        (1, 3, [1, 2, 2, 1]),
        (2, 1, [0, 1]),
    ]


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = (
        make_docs_with_shared_lines()
        + make_edge_case_rows()
        + [(500, "Everywhere\nmine\n" * 20_000)]
    )
    docs = make_adversarial_df(spark, rows)
    assert run_line_dedup(docs) == list(brute_force_dedup(rows, 10, False))


def test_results_match_when_bitmaps_exceed_broadcast_threshold(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr("orderloom.operators.joins.BROADCAST_BYTES", 0)
    rows = make_docs_with_shared_lines()
    assert run_line_dedup(documents(spark, rows)) == list(
        brute_force_dedup(rows, 10, False)
    )


def test_query_matches_sql(spark, medium_dir, tmp_path):
    for data_dir in (
        medium_dir,
        write_data_folder(
            tmp_path, make_docs_with_shared_lines() + make_edge_case_rows()
        ),
    ):
        assert_query_matches_sql(queries.line_dedup, spark, data_dir)
