"""Link entities in English questions, such as countries and customers, to flat table values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.evaluation import evaluate_once
from orderloom.scratch import materialize_with_metrics

# Columns whose values a question may mention, mapped to the noun that may qualify the mention.
# A value that appears in several columns resolves to the first one listed.
ENTITY_COLUMNS = {
    "region": "region",
    "country": "country",
    "product_category": "category",
    "customer_name": "customer",
    "city": "city",
    "product_name": "product",
}

_NUMBER = r"-?[0-9]++(?:,[0-9]{3}(?![0-9]))*+(?:\.[0-9]+)?+(?!\p{L})"
_WORD = rf"{_NUMBER}|[\p{{L}}\p{{M}}\p{{N}}]+|[<>=%]|!="
_FILLER_PHRASES = (
    "show|list|give|tell|me|what about|what is|what are|what was|what were|i need|i want"
    "|i would like|can you|could you|please|thanks|thank you|the|our|its"
)


def normalize_question(question: Column | str) -> Column:
    """Lowercase a question and strip filler phrases and punctuation."""
    words = F.regexp_extract_all(F.lower(question), F.lit(_WORD), 0)
    text = F.regexp_replace(
        F.array_join(words, " "), f",|(?<![^ ])(?:{_FILLER_PHRASES})(?: |$)", ""
    )
    return F.trim(text)


def link_entities(
    questions_df: DataFrame, orders_df: DataFrame, reserved: str
) -> DataFrame:
    """Replace the entity mentions in each `request` with placeholders @0, @1, etc.

    Returns `question`, the masked request (`rest`) and the entities (`names`), each with its
    `field` and its `spellings` as SQL literals. Longer mentions are replaced first, so a country is
    not matched again inside its region's name. Phrases matching `reserved` are never entities.
    """
    masked_request = F.expr("""aggregate(
        found,
        named_struct('rest', ' ' || request || ' ', 'names', slice(found, 1, 0)),
        (so_far, name) -> IF(
            contains(so_far.rest, ' ' || name.phrase || ' '),
            named_struct(
                'rest',
                replace(so_far.rest, ' ' || name.phrase || ' ', ' @' || size(so_far.names) || ' '),
                'names',
                array_append(so_far.names, name)),
            so_far))""")
    return (
        questions_df.join(
            _find_mentions(questions_df, orders_df, reserved), "question", "left"
        )
        .withColumn("found", F.expr("sort_array(coalesce(found, array()))"))
        .withColumn("taken", evaluate_once(masked_request))
        .selectExpr("question", "trim(taken.rest) AS rest", "taken.names")
    )


def _find_mentions(
    questions_df: DataFrame, orders_df: DataFrame, reserved: str
) -> DataFrame:
    """Collect each question's mentions in `found` by joining its word n-grams to entity aliases.

    A mention resolves to the exact matching value if there is one. Otherwise it resolves to all
    values that differ from it only in case, spacing or punctuation.
    """
    aliases_df = _build_entity_aliases(orders_df).filter(
        ~F.col("phrase").rlike(f"^(?:{reserved})$")
    )
    lookup_df, metrics = materialize_with_metrics(
        aliases_df, "names", words=F.max("words")
    )
    ngrams_sql = f"""flatten(transform(words, (word, start) -> transform(
        sequence(1, least({metrics["words"] or 1}, size(words) - start)),
        count -> array_join(slice(words, start + 1, count), ' '))))"""
    is_exact_match = (
        "value = trim(value) AND contains(regexp_replace(question, ' +', ' '), value)"
    )
    literal = F.concat(
        F.lit("'"), F.regexp_replace("value", r"['\\]", r"\\$0"), F.lit("'")
    )
    all_spellings = F.array_join(F.sort_array(F.collect_list(literal)), ", ")
    mention = F.struct(
        F.expr("-words AS longest_first"), "place", "phrase", "field", "spellings"
    )
    return (
        questions_df.withColumn("words", F.split("request", " "))
        .selectExpr("question", f"explode(array_distinct({ngrams_sql})) AS phrase")
        .join(lookup_df, "phrase")
        .groupBy("question", "words", "place", "phrase", "field")
        .agg(
            F.coalesce(
                F.max(F.when(F.expr(is_exact_match), literal)), all_spellings
            ).alias("spellings")
        )
        .groupBy("question")
        .agg(F.collect_list(mention).alias("found"))
    )


def _build_entity_aliases(orders_df: DataFrame) -> DataFrame:
    """Build normalized aliases for each entity value, with and without its qualifying noun."""
    values_df = orders_df.unpivot([], list(ENTITY_COLUMNS), "field", "value").distinct()
    column_position = F.array_position(F.lit(list(ENTITY_COLUMNS)), F.col("field"))
    noun = F.lit(list(ENTITY_COLUMNS.values()))[column_position - 1]
    phrases = F.array(
        "name", F.concat_ws(" ", noun, "name"), F.concat_ws(" ", "name", noun)
    )
    return (
        values_df.withColumn("name", evaluate_once(normalize_question("value")))
        .filter("name != ''")
        .select(
            "field",
            "value",
            column_position.alias("place"),
            F.explode(phrases).alias("phrase"),
        )
        .withColumn("words", F.size(F.split("phrase", " ")))
    )
