from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import queries, shingles
from orderloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    documents,
    replace_random_words,
    make_adversarial_df,
    lower,
    make_edge_case_rows,
    make_prose,
    read_rows,
    split_words,
)
from tests.support import collect_rows


def shingle_set(text, width):
    words = tuple(split_words(lower(text)))
    return {
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows, width, threshold_pct):
    doc_shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in doc_shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(doc_shingles.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    return sorted(
        (doc_id, len(doc_shingles[doc_id]), min(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    )


def make_near_duplicate_rows():
    """Build rows covering several duplication patterns.

    Includes a dense cluster with borderline variants, a sparse cluster, a chain of
    successive edits, exact duplicates and documents that share a passage.
    """
    dense_base = make_prose("tight", 200)
    sparse_base = make_prose("loose", 200)
    chain = [make_prose("chain", 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 4))
    borderline_texts = [replace_random_words(dense_base, n, 6) for n in range(200, 206)]
    texts = [
        *(replace_random_words(dense_base, n, 1 + n % 2) for n in range(90)),
        *borderline_texts,
        *(replace_random_words(text, "again", 2) for text in borderline_texts),
        *(replace_random_words(sparse_base, n, 2 + n % 4) for n in range(50)),
        *chain[::2],
        *chain[1::2],
        *[make_prose("copy").upper(), make_prose("copy").upper().replace(" ", "\n")]
        * 20,
        *(make_prose("passage", 100) + " " + make_prose(n, 30) for n in range(80)),
    ]
    return list(enumerate(texts, -20))


def test_shingle_sets_minhash_signatures_and_intersections():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        make_prose(1),
        replace_random_words(make_prose(1), 1, 5),
        "a b a b a b",
    ]
    hashes, offsets = shingles.shingle_sets(pa.array(texts), 3)
    expected_sets = [shingle_set(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected_sets))
    overlaps = shingles.intersection_sizes(hashes, np.diff(offsets))
    assert all(
        overlaps[a, b] == len(expected_sets[a] & expected_sets[b])
        for a, b in combinations(range(len(expected_sets)), 2)
    )
    jaccard_estimate = (
        shingles.count_signature_matches(shingles.minhash_signatures(hashes, offsets))[
            -3, -2
        ]
        / 128
    )
    assert jaccard_estimate == pytest.approx(
        overlaps[-3, -2] / len(expected_sets[-3] | expected_sets[-2]), abs=0.12
    )


def test_tree_count_increases_with_recall():
    assert 1 < SimilarityConfig(recall=0.9).trees < SimilarityConfig().trees < 30
    assert SimilarityConfig(percent=100).trees == 1


@pytest.mark.parametrize("node_size", [16, 256])
def test_clusters_of_any_size_match_brute_force(spark, node_size):
    rows = make_near_duplicate_rows()
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(3, 85, node_size=node_size)
    )
    assert sorted(collect_rows(result_df)) == brute_force_dedup(rows, 3, 85)


def test_similarity_threshold_is_inclusive_lower_bound(spark):
    def make_text(pair, num_shingles):
        return " ".join(f"w{pair}x{n}" for n in range(num_shingles + 4))

    rows = [(2 * pair, make_text(pair, 100)) for pair in range(200)]
    rows += [(2 * pair + 1, make_text(pair, 80 - pair % 2)) for pair in range(200)]
    duplicates_df = find_near_duplicates(documents(spark, rows)).filter("NOT kept")
    assert sorted(collect_rows(duplicates_df, "doc_id")) == [
        (doc_id,) for doc_id in range(1, 400, 4)
    ]


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (1, make_prose(1)),
        *make_edge_case_rows(),
        (2, replace_random_words(make_edge_case_rows()[-1][1], 1, 300)),
    ]
    docs = make_adversarial_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (doc_id,) for doc_id, _, _, is_kept in brute_force_dedup(rows, 5, 80) if is_kept
    ]
    assert sorted(collect_rows(deduplicated_df, "doc_id")) == expected
    assert len(expected) == len(rows) - 2


def test_query_matches_brute_force(spark, small_dir):
    result_df = queries.near_dedup(spark, small_dir)
    assert sorted(collect_rows(result_df)) == brute_force_dedup(
        read_rows(small_dir), 3, 85
    )


def test_query_matches_sql(spark, medium_dir):
    assert_query_matches_sql(queries.near_dedup, spark, medium_dir)
