"""Tests for tokenization, packing and token counts, using `tokenizers` as the reference."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.packing import (
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from orderloom.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from orderloom.llm.tokenizer import DEFAULT_FILE, Tokenizer
from tests.llm.corpus import (
    make_adversarial_df,
    make_edge_case_rows,
    make_prose,
    read_rows,
)
from tests.support import make_df, collect_rows

FRAGMENTS = [*" \n\t\r.,'sa1é語😀\x1c\x85   　", "  ", "'ll", "<|endoftext|>"]


@cache
def library(name=DEFAULT_FILE):
    return tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


@cache
def ours(name=DEFAULT_FILE):
    return Tokenizer(f"{os.environ['TOKENIZER_DIR']}/{name}")


def encode_token_ids(text, name=DEFAULT_FILE):
    return library(name).encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", [DEFAULT_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = ours(name).encode(pa.array(texts))
    ids_per_text = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert ids_per_text == [encode_token_ids(text, name) for text in texts]


def test_best_fit_selects_fullest_bin_with_capacity():
    assert best_fit([6, 7, 3, 4, 1], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 6, 0])


def test_merging_underfull_bins_outperforms_per_group_packing(spark):
    rng = random.Random(1)
    rows = [(doc_id, rng.randint(1, 40)) for doc_id in range(600)]
    pieces_df = make_df(spark, {"doc_id": "bigint", "length": "bigint"}, rows)
    merged_lengths = get_sequence_lengths(
        pack_pieces(pieces_df, context=200, group_items=20, fan_in=4)
    )
    assert (
        sum(merged_lengths) == sum(length for _, length in rows)
        and max(merged_lengths) <= 200
    )
    unmerged_lengths = get_sequence_lengths(
        pack_pieces(pieces_df, 200, group_items=20, fan_in=30, nearly_full=0)
    )
    min_bins = math.ceil(sum(merged_lengths) / 200)
    assert len(merged_lengths) - min_bins < (len(unmerged_lengths) - min_bins) / 4
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(pieces_df, context=39)


def test_packing_round_trips_edge_case_documents(spark):
    rows = [
        (1, make_prose(1)),
        (2, " a" * 63),
        (3, " a" * 64),
        (4, " a" * 127),
        *make_edge_case_rows(),
    ]
    packed_df = pack_pieces(
        split_into_pieces(make_adversarial_df(spark, rows), Tokenizer(), 64), 64
    )
    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    reconstructed = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(reconstructed[piece.doc_id]) and (
            piece.length == 64 or not piece.piece
        )
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        reconstructed[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert reconstructed == {
        doc_id: [*encode_token_ids(text), 0] for doc_id, text in rows
    }


def test_packing_query(spark, medium_dir):
    packed_df = queries.best_fit_packing(spark, medium_dir)
    ids = {
        doc_id: np.array([*encode_token_ids(text), 0], "<u4")
        for doc_id, text in read_rows(medium_dir)
    }
    for doc_id, start, length, checksum in collect_rows(
        packed_df, "doc_id", "start", "length", "ids_crc32"
    ):
        assert checksum == zlib.crc32(ids[doc_id][start : start + length])
    sequence_lengths = get_sequence_lengths(packed_df)
    assert (
        sum(sequence_lengths) == sum(map(len, ids.values()))
        and max(sequence_lengths) <= 2048
    )
    assert sum(sequence_lengths) > 0.99 * 2048 * len(sequence_lengths)


def test_histogram_quantiles_and_truncated_totals_per_subset(spark):
    docs = make_adversarial_df(
        spark,
        [(n, make_prose(n % 50, 1 + n % 50 * 7)) for n in range(100)]
        + make_edge_case_rows(),
    )
    lengths = defaultdict(list)
    for subset, text in collect_rows(docs, "length", "text"):
        lengths[subset].append(len(encode_token_ids(text)))
    histogram = length_histogram(docs, Tokenizer(), by="length")
    quantiles = [0, 0.25, 0.5, 1]
    limits = [0, 1, 2, 127, 128, 500, 10**9]
    assert Counter(collect_rows(length_quantiles(histogram, quantiles))) == Counter(
        (subset, quantile, np.quantile(values, quantile, method="inverted_cdf"))
        for subset, values in lengths.items()
        for quantile in quantiles
    )
    assert Counter(collect_rows(truncated_totals(histogram, limits))) == Counter(
        (
            subset,
            limit,
            sum(np.array(values) > limit),
            retained_tokens,
            sum(values) - retained_tokens,
        )
        for subset, values in lengths.items()
        for limit in limits
        for retained_tokens in [np.minimum(values, limit).sum()]
    )


def test_token_count_query(spark, small_dir):
    lengths = np.array(
        [len(encode_token_ids(text)) for _, text in read_rows(small_dir)]
    )
    histogram = queries.token_counts(spark, small_dir).collect()
    assert {row.length: row.documents for row in histogram} == Counter(lengths.tolist())
    for row in histogram:
        assert row.truncated_tokens == np.minimum(lengths, row.length).sum()
        assert row.share_at_most == (lengths <= row.length).mean()
        assert (row.total_documents, row.total_tokens) == (len(lengths), lengths.sum())
