"""Text statistics as Spark expressions. Each runs in roughly linear time in the text length."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.evaluation import evaluate_once
from orderloom.llm.documents import split_words, text

PHRASE_WORDS = 3

# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for with as was on be by "
    "der die und das den von zu mit ist des sich nicht ein eine "
    "de la le et les un une en du que pour dans "
    "el y los del se las por con"
).split()

# Line counts exclude blank lines.
MEASURES: dict[str, Callable[[], Column]] = {
    "n_words": lambda: F.size("words"),
    "word_chars": lambda: F.length(F.concat_ws("", "words")),
    "n_symbols": lambda: F.regexp_count("text", F.lit("[#*$%&|<>]")),
    "n_dup_lines": lambda: F.size("lines") - F.size(F.array_distinct("lines")),
    "n_repeat_words": lambda: _count_repeated_words(F.col("phrases")),
    "n_lines": lambda: F.size("lines"),
    "n_capitals": lambda: F.regexp_count("text", F.lit(r"\p{Lu}")),
    "n_letterless_words": lambda: _count("words", lambda word: ~word.rlike(r"\p{L}")),
    "n_bullet_lines": lambda: _count(
        "lines", lambda line: line.rlike(r"^\s*[-*•‣◦]\s")
    ),
    "n_ellipsis_lines": lambda: _count("lines", _ends_with_ellipsis),
    "n_distinct_words": lambda: F.size(F.array_distinct("words")),
    "n_stop_words": lambda: _count("words", lambda word: word.isin(STOP_WORDS)),
    "n_sentences": lambda: _count("words", lambda word: word.endswith(".")),
}


def measure(docs: DataFrame, passthrough: Column, names: Iterable[str]) -> DataFrame:
    """Return `passthrough` (as `carried`) and the named `MEASURES`, which are 0 for null text."""
    tokenized = docs.select(
        passthrough.alias("carried"),
        text().alias("text"),
        evaluate_once(split_words(text())).alias("words"),
        F.filter(F.split(text(), "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    ).withColumn("phrases", evaluate_once(_sorted_phrases(F.col("words"))))
    metrics = F.struct(*(MEASURES[name]().cast("long").alias(name) for name in names))
    return tokenized.select("carried", evaluate_once(metrics).alias("all")).select(
        "carried", "all.*"
    )


def _sorted_phrases(words: Column) -> Column:
    """Return the 64-bit hash and position of each word trigram, sorted so duplicates are adjacent."""

    def hash_phrase(start: Column) -> Column:
        return F.xxhash64(*(words[start + offset] for offset in range(PHRASE_WORDS)))

    last_start = F.size(words) - PHRASE_WORDS
    phrases = F.transform(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(F.array()),
        lambda start: F.struct(hash_phrase(start).alias("hash"), start.alias("place")),
    )
    return F.sort_array(phrases)


def _count_repeated_words(phrases: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text."""

    def is_duplicate(phrase: Column, i: Column) -> Column:
        return phrase["hash"].isin(
            F.get(phrases, i - 1)["hash"], F.get(phrases, i + 1)["hash"]
        )

    positions = F.transform(
        F.filter(phrases, is_duplicate),
        lambda phrase: F.sequence(
            phrase["place"], phrase["place"] + (PHRASE_WORDS - 1)
        ),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _count(column: str, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(column, predicate))


def _ends_with_ellipsis(line: Column) -> Column:
    return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")
