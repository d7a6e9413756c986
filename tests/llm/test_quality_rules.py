from orderloom.llm import queries
from orderloom.llm.quality_rules import (
    BASE,
    RULE_BITS,
    STANDARD,
    STRICT,
    Policy,
    compute_ablations,
    apply_policy,
    build_quality_metrics,
    filter_by_policy,
)
from tests.llm.corpus import (
    assert_query_matches_sql,
    documents,
    make_adversarial_df,
    make_edge_case_rows,
    make_prose,
    write_data_folder,
)
from tests.support import collect_multiset, collect_rows

# Synthetic texts that each violate exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": make_prose(1, 49),
    "repeated_phrases": " ".join([make_prose(2, 30)] * 2),
    "many_symbols": make_prose(3).replace(" ", "## "),
    "shouting": make_prose(4).upper(),
    "few_real_words": make_prose(5, 40) + " " + " ".join(map(str, range(100, 130))),
    "odd_word_length": " ".join(make_prose(n, 8).replace(" ", "") for n in range(60)),
    "repeated_lines": make_prose(7) + "\nMenu" * 2,
    "bullet_list": "\n".join("- " + make_prose(n, 12) for n in range(10)),
    "cut_off_lines": "\n".join(make_prose(n, 10) + "... " for n in range(10)),
}
ROWS = list(
    enumerate([make_prose(0), *LOW_QUALITY_TEXTS.values(), make_prose(9, 20).upper()])
)


def test_each_rule_sets_its_own_bit(spark):
    failures = dict(
        collect_rows(
            build_quality_metrics(documents(spark, ROWS)), "doc_id", "failures"
        )
    )
    combined_mask = RULE_BITS["too_short"] | RULE_BITS["shouting"]
    assert [failures[doc_id] for doc_id, _ in ROWS] == [
        0,
        *map(RULE_BITS.get, LOW_QUALITY_TEXTS),
        combined_mask,
    ]


def test_policies_and_ablations_require_only_stored_metrics(spark, tmp_path):
    build_quality_metrics(documents(spark, ROWS), str(tmp_path / "ledger"))
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))

    def count_passing(policy):
        return apply_policy(metrics_df, policy).filter("kept").count()

    assert [count_passing(policy) for policy in (BASE, STANDARD, STRICT)] == [8, 4, 1]
    for rule, is_enforced, num_failed, num_affected, _ in compute_ablations(
        metrics_df
    ).collect():
        toggled_policy = Policy(9, tuple(set(STANDARD.rules) ^ {rule}))
        assert count_passing(toggled_policy) == 4 + (
            num_affected if is_enforced else -num_affected
        )
        assert num_failed == 1 + (rule in ("too_short", "shouting"))


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs = make_adversarial_df(spark, ROWS[:3] + make_edge_case_rows())
    passing_df = filter_by_policy(docs)
    assert passing_df.dtypes == docs.dtypes
    assert collect_multiset(passing_df) == collect_multiset(
        docs.filter(f"doc_id = {make_edge_case_rows()[-1][0]} OR text = '{ROWS[0][1]}'")
    )
    metrics_df = build_quality_metrics(docs)
    assert metrics_df.count() == docs.count()
    assert set(metrics_df.filter("doc_id = 9000").first()) == {
        9000,
        0,
        RULE_BITS["too_short"],
    }


def test_query_matches_sql(spark, medium_dir, tmp_path):
    for data_dir in (
        medium_dir,
        write_data_folder(tmp_path, ROWS + make_edge_case_rows() + [(99, "a a a a")]),
    ):
        assert_query_matches_sql(queries.quality_rules, spark, data_dir)


def test_standard_policy_agrees_with_labels_on_texts_meeting_min_length(
    spark, medium_dir
):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    joined_df = (
        queries.quality_rules(spark, medium_dir)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    assert joined_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98
