"""Benchmark decontamination using a set similarity join with prefix filtering.

Based on Xiao et al., "Efficient similarity joins for near duplicate detection" (2008). Each window
of a benchmark item is a set of (shingle, offset) pairs. A document span that contains `required` of
a window's n shingles must contain one of its n - required + 1 rarest, so only those are used as join
keys. This avoids joining on common phrases, which would pair many documents with many items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.evaluation import evaluate_once
from orderloom.llm.documents import (
    doc_id,
    deduplicate_by_id,
    lower_ascii,
    run_boundaries,
    split_words,
    text,
)
from orderloom.llm.joins import bloom_prefilter, exclude_ids
from orderloom.scratch import materialize, materialize_with_metrics

# All ASCII characters except digits and lowercase letters.
WORD_DELIMITER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 5,
    containment: float = 1.0,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Return one row per document describing its overlap with `benchmark` (`item_id`, `text`).

    Text is ASCII-lowercased, and ASCII punctuation separates words. Each item is split into sliding
    windows of `window_words` words; a shorter item is one window. A window matches a span of equal
    length that has at least the fraction `containment` of its shingles at the same offsets, so 1.0
    requires an exact match.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by a match), `spans` of those words
    (zero-based `start`, exclusive `end`), the matched `item_ids` sorted as strings, and
    `contaminated`: whether `n_hit` is positive and at least `min_hit_percent` percent of `n_words`.

    Texts without words never match. Duplicate items count once, and items with a null id produce
    hits but are not listed. Documents go through `deduplicate_by_id`. The corpus is scanned once.
    """
    if not (0 < containment <= 1 and 1 <= shingle_words <= window_words):
        raise ValueError(
            "containment must be in (0, 1], and a shingle must fit into a window"
        )
    item_windows, metrics = materialize_with_metrics(
        _item_windows(benchmark, window_words),
        "windows",
        widths=F.collect_set(F.least("size", F.lit(shingle_words))),
    )
    shingles = materialize(
        _window_shingles(item_windows, shingle_words, containment), "members"
    )
    matches = materialize(
        _match_shingles(docs, shingles, metrics["widths"] or [shingle_words]), "matches"
    )
    occurrences = materialize(
        _verify_candidates(_find_candidates(matches, shingles), shingles, matches),
        "found",
    )

    covered = occurrences.select(
        "doc_id", F.explode(F.expr("sequence(start, start + size - 1)"))
    )
    hits = covered.groupBy("doc_id").agg(F.collect_set("col").alias("hit"))
    matched_items = (
        occurrences.join(item_windows.select("window", "item_id"), "window")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    hit_summary = hits.join(matched_items, "doc_id").select(
        "doc_id",
        "item_ids",
        F.size("hit").alias("n_hit"),
        _spans(F.col("hit")).alias("spans"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    word_counts = matches.filter("is_first").select("doc_id", "n_words")
    return word_counts.join(hit_summary, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by `find_contamination`."""
    contamination = find_contamination(docs, benchmark, **options)
    return exclude_ids(deduplicate_by_id(docs), contamination.filter("contaminated"))


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split items into windows: `item_id`, `size` in words, `passage` and its hash, `window`."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words())
    passages = items.filter(F.size("words") > 0).select(
        "item_id",
        F.least(F.size("words"), F.lit(window_words)).alias("size"),
        F.explode(F.array_distinct(_ngrams_or_whole(window_words))).alias("passage"),
    )
    return passages.withColumn("window", F.unhex(F.md5("passage")))


def _window_shingles(
    item_windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Explode each distinct window into one row per `shingle` and `offset`."""
    windows = item_windows.drop("item_id").distinct()
    n_shingles = F.greatest(F.col("size") - shingle_words + 1, F.lit(1))
    n_required = F.ceil(F.round(n_shingles * containment, 9))
    return windows.withColumn("words", evaluate_once(F.split("passage", " "))).select(
        "window",
        "size",
        n_required.alias("required"),
        (n_shingles - n_required + 1).alias("prefix_size"),
        F.posexplode(_ngrams_or_whole(shingle_words)).alias("offset", "shingle"),
    )


def _match_shingles(
    docs: DataFrame, window_shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Return corpus shingles that may be in the benchmark, plus each document's first row."""
    words = deduplicate_by_id(docs).select(doc_id(), _words())
    shingles = words.withColumn("n_words", F.size("words").cast("long")).select(
        "doc_id",
        "n_words",
        F.posexplode_outer(F.concat(*map(_ngrams, sorted(widths)))).alias(
            "index", "shingle"
        ),
    )
    with_positions = shingles.select(
        "doc_id",
        "n_words",
        "shingle",
        F.try_mod("index", "n_words").cast("int").alias("position"),
        (F.coalesce("index", F.lit(0)) == 0).alias("is_first"),
    )
    return bloom_prefilter(
        with_positions, window_shingles, "shingle", also=F.col("is_first")
    )


def _find_candidates(matches: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Find each `start` where a window fits in the document and a prefix shingle matches."""
    shingle_counts = matches.groupBy("shingle").count()
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    with_counts = window_shingles.join(shingle_counts, "shingle", "left")
    prefixes = with_counts.withColumn("rank", F.row_number().over(rarest_first)).filter(
        "rank <= prefix_size"
    )
    return (
        matches.join(prefixes, "shingle")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("n_words >= size AND start BETWEEN 0 AND n_words - size")
        .select("doc_id", "window", "start")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, window_shingles: DataFrame, matches: DataFrame
) -> DataFrame:
    """Keep candidates that match enough of their window's shingles by exact string comparison."""
    expected = candidates.join(window_shingles, "window").withColumn(
        "position", F.expr("start + offset")
    )
    present = expected.join(matches, ["doc_id", "position", "shingle"], "left_semi")
    overlaps = present.groupBy("doc_id", "window", "start", "size", "required").count()
    return overlaps.filter("count >= required").select(
        "doc_id", "window", "start", "size"
    )


def _words() -> Column:
    return evaluate_once(split_words(lower_ascii(text()), WORD_DELIMITER)).alias(
        "words"
    )


def _ngrams(width: int) -> Column:
    """Return the `width`-word n-gram at each position of `words`, or null if too few remain."""

    def ngram_at(word: Column, index: Column) -> Column:
        next_words = [F.get("words", index + offset) for offset in range(1, width)]
        return F.when(
            index + width <= F.size("words"), F.concat_ws(" ", word, *next_words)
        )

    return F.transform("words", ngram_at)


def _ngrams_or_whole(width: int) -> Column:
    full_text = F.array(F.concat_ws(" ", "words"))
    return F.when(F.size("words") < width, full_text).otherwise(
        F.array_compact(_ngrams(width))
    )


def _spans(positions: Column) -> Column:
    boundaries = run_boundaries(positions)
    starts = F.filter(boundaries, lambda _, i: i % 2 == 0)
    ends = F.filter(boundaries, lambda _, i: i % 2 == 1)
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))
