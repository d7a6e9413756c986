"""Translate a DataFrame of English questions into SELECT statements on the flat table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.assistant.console import create_flat_console
from orderloom.assistant.names import normalize_question
from orderloom.assistant.phrasebook import compose_statements
from orderloom.assistant.replies import ID_COLUMNS, clean_sql
from orderloom.assistant.statements import statement_id, try_statements
from orderloom.functions.evaluation import evaluate_once
from orderloom.operators.combine import union_all
from orderloom.operators.partitioning import repartition_by_key
from orderloom.operators.picking import keep_first, keep_last
from orderloom.schemas import FLAT_ORDERS
from orderloom.scratch import materialize

# Takes a batch of prompts and returns one reply (or None) per prompt. Runs on the executors.
LanguageModel = Callable[[Sequence[str]], Sequence[str | None]]

INSTRUCTIONS = f"""\
Reply with one Spark SQL SELECT statement as plain text, without code fences or explanations.
The only table is orders({", ".join(f"{name} {data_type}" for name, data_type in FLAT_ORDERS.items())}).
Each row is one order line. It has none of {", ".join(ID_COLUMNS)}; count lines with COUNT(*).
Question: """

_ANSWER_COLUMNS = ("sql_text", "origin")


def translate_questions(
    questions_df: DataFrame,
    orders_df: DataFrame,
    *,
    history: DataFrame | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Add `sql_text` and its `origin` for each `question`; both are null if translation fails.

    Sources are tried in order on the remaining untranslated questions: the `phrasebook`, the most
    frequent statement in `history` (an earlier log of `question` and `reply`), then the `model`.
    The last two are queried once per normalized request. A statement from any source is used only
    if it is a single query that resolves against the table's schema.
    """
    pending_df = (
        questions_df.select("question")
        .distinct()
        .withColumn("request", normalize_question("question"))
    )
    pending_df = materialize(pending_df, "wordings").where("request != ''")

    def deduplicate_requests(
        source: Callable[[DataFrame], DataFrame],
    ) -> Callable[[DataFrame], DataFrame]:
        return lambda df: df.join(
            source(keep_first(df, ["request"], ["question"])), "request"
        )

    sources = {
        "phrasebook": lambda df: _filter_valid_sql(
            compose_statements(df, orders_df), orders_df
        )
    }
    if history is not None:
        sources["history"] = deduplicate_requests(
            lambda requests_df: _lookup_history(requests_df, history, orders_df)
        )
    if model is not None:
        sources["model"] = deduplicate_requests(
            lambda requests_df: _filter_valid_sql(
                _query_model(requests_df, model), orders_df
            )
        )
    answer_dfs = []
    for origin, source in sources.items():
        translated_df = source(pending_df).select(
            "question", "sql_text", F.lit(origin).alias("origin")
        )
        answer_dfs.append(materialize(translated_df, origin))
        pending_df = pending_df.join(answer_dfs[-1], "question", "anti")
    result_df = questions_df.join(union_all(answer_dfs), "question", "left")
    return result_df.select(*questions_df.columns, *_ANSWER_COLUMNS)


def _lookup_history(
    requests_df: DataFrame, history: DataFrame, orders_df: DataFrame
) -> DataFrame:
    statement_counts_df = (
        history.groupBy("question", "reply")
        .count()
        .withColumn("request", evaluate_once(normalize_question("question")))
        .groupBy("request", clean_sql("reply").alias("sql_text"))
        .agg(F.sum("count").alias("votes"))
        .join(requests_df, "request", "semi")
    )
    return keep_last(
        _filter_valid_sql(statement_counts_df, orders_df),
        ["request"],
        ["votes", "sql_text"],
    )


def _query_model(requests_df: DataFrame, model: LanguageModel) -> DataFrame:
    def generate_replies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["request"]].assign(reply=list(model(batch["prompt"].tolist())))

    prompts_df = requests_df.select(
        "request", F.concat(F.lit(INSTRUCTIONS), "question").alias("prompt")
    )
    replies_df = repartition_by_key(prompts_df, "request").mapInPandas(
        generate_replies, "request string, reply string"
    )
    return replies_df.select("request", clean_sql("reply").alias("sql_text"))


def _filter_valid_sql(candidates_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Keep candidates whose `sql_text` resolves against the flat table, without executing them."""
    console = create_flat_console(orders_df)
    candidates_df = materialize(candidates_df, "candidates")

    def validate_statement(sql_text: str) -> dict[str, object]:
        console.query(sql_text)
        return {}

    valid_df = try_statements(candidates_df, validate_statement, {}).where(
        "error IS NULL"
    )
    return candidates_df.select("*", statement_id("sql_text")).join(
        valid_df, "statement_id", "semi"
    )
