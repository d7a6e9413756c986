"""Rule-based text-to-SQL: builds SELECT statements for sales questions without a language model.

A question is translated only if every token is a vocabulary phrase or an entity in the flat table,
and the tokens match a known query pattern. Returning no SQL is safer than misreading the question.

Aggregate queries return one row per group, with the measure last. Rankings keep ties and exclude
null groups and measures. Filter values for the same column are combined with OR; conditions on
different columns are combined with AND.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.assistant import vocabulary
from orderloom.assistant.names import link_entities
from orderloom.assistant.vocabulary import PHRASES, QUERY_PATTERNS
from orderloom.functions.evaluation import evaluate_once

_ANY_PHRASE = "|".join(phrase for phrases in PHRASES.values() for phrase in phrases)


def compose_statements(questions_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return `question` and `sql_text` for each parsable `request`. Expects distinct questions."""
    masked_request = F.col("rest")
    for phrase, replacement in vocabulary.REWRITES.items():
        masked_request = F.regexp_replace(
            masked_request, f"(?<![^ ]){phrase}(?![^ ])", replacement
        )
    tokens = F.regexp_extract_all(
        masked_request, F.lit(f"(?:{_ANY_PHRASE})(?![^ ])|[^ ]+"), 0
    )
    signature = F.regexp_replace(
        F.concat_ws("", "parts.kind"), vocabulary.CONDITIONS, ""
    )
    query_type_cases = (
        F.when(signature.rlike(f"^(?:{pattern})$"), query_type)
        for query_type, pattern in QUERY_PATTERNS.items()
    )
    return (
        link_entities(questions_df, orders_df, reserved=_ANY_PHRASE)
        .withColumn("terms", evaluate_once(tokens))
        .withColumn(
            "parts",
            evaluate_once(
                F.expr(f"transform(terms, term -> {_parse_term_sql('term')})")
            ),
        )
        .withColumn("form", evaluate_once(F.coalesce(*query_type_cases)))
        .filter("form IS NOT NULL")
        .withColumn("slots", evaluate_once(_build_slots()))
        .select("question", "form", "slots.*")
        .select("question", _build_statement().alias("sql_text"))
    )


def _parse_term_sql(term: str) -> str:
    """Build SQL that parses a term into `kind` and `text`. Unknown terms match no query pattern."""
    cases = " ".join(
        f"""WHEN {term} RLIKE '^(?:{phrase})$' THEN named_struct(
            'kind', '{token_type}', 'text', regexp_replace({term}, '^(?:{phrase})$', {_quote_literal(template)}))"""
        for token_type, phrases in PHRASES.items()
        for phrase, template in phrases.items()
    )
    entity = f"names[int(substr({term}, 2))]"
    return f"""CASE
        WHEN startswith({term}, '@') THEN named_struct(
            'kind', string({entity}.place),
            'text', {entity}.field || ' IN (' || {entity}.spellings || ')')
        {cases}
        ELSE named_struct('kind', '?', 'text', '') END"""


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", r"\'") + "'"


def _part_texts(token_types: str) -> Column:
    return F.array_distinct(
        F.filter("parts", lambda part: part["kind"].isin(*token_types))["text"]
    )


def _contains_words(pattern: str) -> Column:
    return F.col("rest").rlike(rf"\b(?:{pattern})\b")


def _build_slots() -> Column:
    """Build a struct of the SQL fragments that fill the statement template."""
    default_measure = (
        F.when(F.size(_part_texts("X")) > 0, "COUNT(*) AS returned_lines")
        .when(_contains_words("cheapest"), vocabulary.LOWEST_PRICE)
        .when(
            _contains_words(vocabulary.MOST_EXPENSIVE_PATTERN), vocabulary.HIGHEST_PRICE
        )
        .otherwise(vocabulary.SALES)
    )
    measures = F.nullif(F.array_join(_part_texts("MY"), ", "), F.lit(""))
    conditions = F.nullif(F.array_join(_build_conditions(), " AND "), F.lit(""))
    return F.struct(
        F.coalesce(measures, default_measure).alias("measures"),
        _part_texts("DK").alias("groups"),
        F.concat_ws(" WHERE ", F.lit("FROM orders"), conditions).alias("source"),
        F.get(_part_texts("U"), 0).alias("bound"),
        F.coalesce(F.get(_part_texts("#"), 0), F.lit("1")).alias("places"),
        F.when(_contains_words(vocabulary.ASCENDING_PATTERN), "ASC")
        .otherwise("DESC")
        .alias("direction"),
    )


def _build_conditions() -> Column:
    """Build the array of WHERE predicates.

    Date ranges form one OR group. Each column has one OR group for its included values and a
    negated one for its excluded values.
    """
    tagged_predicates = r"""filter(
        transform(parts, (part, at) -> named_struct(
            'pool',
            IF(concat_ws('', slice(parts.kind, 1, at + 1)) RLIKE r'O(\d)(?:[AV]?\1)*$', 'NOT ', '')
                || part.kind,
            'text',
            part.text)),
        part -> part.pool RLIKE '[0-9W]$')"""
    grouped_predicates = f"""transform(array_distinct({tagged_predicates}.pool), pool -> format_string(
        '%s(%s)',
        left(pool, length(pool) - 1),
        array_join(filter({tagged_predicates}, part -> part.pool = pool).text, ' OR ')))"""
    return F.sort_array(F.concat(F.expr(grouped_predicates), _part_texts("CXR")))


def _build_statement() -> Column:
    query_type = F.col("form")
    source = F.col("source")
    group_keys = F.col("groups")
    select_exprs = F.array_append(group_keys, F.col("measures"))
    aliases = F.transform(select_exprs, lambda expr: F.substring_index(expr, " ", -1))
    measure = F.element_at(aliases, -1)
    aggregate_sql = F.concat_ws(
        " ",
        F.lit("SELECT"),
        F.array_join(select_exprs, ", "),
        source,
        F.when(F.size(group_keys) > 0, "GROUP BY ALL"),
        F.concat(F.lit("HAVING "), measure, F.lit(" "), "bound"),
    )
    ranking_sql = F.format_string(
        "SELECT %s FROM (SELECT *, RANK() OVER (%sORDER BY %s %s) AS place FROM (%s)"
        " WHERE %s IS NOT NULL) WHERE place <= %s ORDER BY place",
        F.array_join(aliases, ", "),
        F.when(
            F.size(group_keys) > 1, F.format_string("PARTITION BY %s ", aliases[1])
        ).otherwise(""),
        measure,
        "direction",
        aggregate_sql,
        F.array_join(aliases, " IS NOT NULL AND "),
        "places",
    )
    return (
        F.when(query_type == "ranking", ranking_sql)
        .when(
            query_type == "values",
            F.concat_ws(" ", F.lit("SELECT DISTINCT"), group_keys, source),
        )
        .when(query_type == "rows", F.concat(F.lit("SELECT * "), source))
        .otherwise(aggregate_sql)
    )
