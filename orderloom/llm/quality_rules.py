"""Rule-based quality filtering using a per-document failure bitmask.

Texts are scanned once to compute metrics and set one bit per failed rule. Policies and ablations
are then bitwise operations on that small metrics table and never rescan the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import doc_id
from orderloom.llm.measurements import measure
from orderloom.scratch import materialize
from orderloom.sources.parquet_files import write_parquet

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letterless_words",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Failure predicate per rule. Order determines bit positions in stored tables, so append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "few_real_words": "100 * n_letterless_words > 30 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A set of rules that reject a document. Use a new version whenever the set changes."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self) -> Column:
        """Return the `failures` bitmask restricted to the rules this policy enforces."""
        return F.col("failures").bitwiseAND(self.mask)


BASE = Policy(1, ("too_short", "repeated_phrases"))
STANDARD = Policy(
    2, (*BASE.rules, "many_symbols", "shouting", "few_real_words", "odd_word_length")
)
STRICT = Policy(3, tuple(RULES))


def build_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return each input row's `doc_id`, quality metrics and `failures` bitmask.

    Writes to the new directory `path`, or to a scratch table if omitted. A null or empty text has
    all-zero metrics and fails only `too_short`. Duplicate rows and rows with null ids are preserved.
    """
    metrics = _evaluate_rules(docs, doc_id()).withColumnRenamed("carried", "doc_id")
    if path is None:
        return materialize(metrics, "ledger")
    write_parquet(metrics, path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add `policy_version` and a `kept` flag indicating whether each row passes the policy."""
    policy_cols = {
        "policy_version": F.lit(policy.version),
        "kept": policy.violations() == 0,
    }
    return metrics.withColumns(policy_cols)


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass `policy`, unchanged. Rules are evaluated inline to avoid a shuffle."""
    return (
        apply_policy(_evaluate_rules(docs, F.struct("*")), policy)
        .filter("kept")
        .select("carried.*")
    )


def compute_ablations(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return one row per rule with its failure count and the impact of toggling it.

    `decided` and `decided_words` count the documents and words that would be recovered by disabling
    an enforced rule, or dropped by enabling an unenforced one. Empty input yields no rows.
    """
    patterns = metrics.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = F.map_from_arrays(F.lit(list(RULE_BITS)), F.lit(list(RULE_BITS.values())))
    bit = F.col("bit")
    fails_rule = F.col("failures").bitwiseAND(bit) != 0
    is_sole_failure = fails_rule & (
        policy.violations().bitwiseAND(F.bitwise_not(bit)) == 0
    )
    return (
        patterns.select("*", F.explode(rules).alias("rule", "bit"))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("enforced"))
        .agg(
            F.sum(fails_rule.cast("int") * F.col("documents")).alias("failed"),
            F.sum(is_sole_failure.cast("int") * F.col("documents")).alias("decided"),
            F.sum(is_sole_failure.cast("int") * F.col("words")).alias("decided_words"),
        )
    )


def _evaluate_rules(docs: DataFrame, passthrough: Column) -> DataFrame:
    bits = (
        F.expr(predicate).cast("long") * RULE_BITS[name]
        for name, predicate in RULES.items()
    )
    return measure(docs, passthrough, METRIC_COLUMNS).withColumn("failures", sum(bits))
