"""Parse raw model replies into typed answers and build summary reports."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)

from guildbook import vocabulary
from guildbook.functions import json_replies
from guildbook.functions.text import normalize_skills

ANSWER_FIELDS = list(json_replies.ANSWER_TYPES)


def was_answered() -> Column:
    """Return a predicate for successful calls with non-null reply text."""
    return (
        col("http_status").eqNullSafe(vocabulary.HTTP_OK)
        & col("reply_text").isNotNull()
    )


def deduplicate_calls(replies: DataFrame) -> DataFrame:
    """Keep one row per ``reply_id``; rows with the same ID are duplicates caused by redelivery."""
    return replies.dropDuplicates(["reply_id"])


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each row's ``http_status`` and ``reply_text``, adding ``outcome`` and the typed answer fields.

    The outcome is the first that applies: ``call_failed``; ``invalid_json``; ``bad_shape`` (not an object,
    or a non-numeric score); ``unstorable`` (persona or skills of the wrong type); ``ok``. Answer fields are
    populated only for ``ok``, with defaults for missing keys. ``given_score`` is the score before scaling, and
    ``mistyped`` describes the type errors in an unstorable answer.
    """
    input_columns = [col(name) for name in replies.columns]
    for projection in (*_parsing_projections(), *_outcome_projections()):
        replies = replies.select(*input_columns, *projection)
    return replies


@cache
def _parsing_projections() -> list[list[Column | str]]:
    """Return projections that parse a reply into ``_failure`` and the answer fields (null on type mismatch)."""
    text = col("_text")
    well_formed = col("_regular")
    tagged = col("_irregular")
    failure = (
        when(text.isNull(), vocabulary.CALL_FAILED)
        .when(well_formed.isNotNull(), None)
        .when(~json_replies.is_strict_json(text), vocabulary.INVALID_JSON)
        .when(~text.startswith("{"), vocabulary.BAD_SHAPE)
    )
    fallback_fields = when(
        expr("_regular IS NULL AND _failure IS NULL"),
        json_replies.extract_tagged_fields(text),
    )

    def parse_field(
        name: str, convert: Callable[[Column], Column], default: Column
    ) -> Column:
        value_or_default = when(
            tagged[name].isNull(), coalesce(well_formed[name], default)
        )
        return value_or_default.otherwise(convert(tagged[name])).alias(name)

    parsed = struct(
        "_failure",
        parse_field("persona", json_replies.as_string, lit(vocabulary.UNKNOWN_PERSONA)),
        parse_field("skills", json_replies.as_strings, array()),
        parse_field("confidence_score", json_replies.as_number, lit(0.0)),
        parse_field("reasoning", json_replies.as_string, lit("")),
    )
    return [
        [
            when(was_answered(), json_replies.json_block(col("reply_text"))).alias(
                "_text"
            )
        ],
        [text, json_replies.parse_well_formed_answer(text).alias("_regular")],
        [text, well_formed, failure.alias("_failure")],
        [well_formed, "_failure", fallback_fields.alias("_irregular")],
        # Use a generator to stop Spark from duplicating the parsing expressions in downstream filters.
        [inline(array(parsed))],
    ]


@cache
def _outcome_projections() -> list[list[Column | str]]:
    """Return projections that derive ``outcome`` and null out the answer unless it is ``ok``."""
    score = col("confidence_score")
    type_error_outcome = when(score.isNull(), vocabulary.BAD_SHAPE).when(
        expr("persona IS NULL OR skills IS NULL"), vocabulary.UNSTORABLE
    )
    answer = {name: col(name) for name in ANSWER_FIELDS}
    answer |= {
        "confidence_score": json_replies.scale_confidence(score),
        "given_score": score,
    }
    is_ok = col("outcome") == vocabulary.OK
    error_message = concat_ws(
        " and ",
        when(isnull("persona"), "persona is not a string"),
        when(isnull("skills"), "skills is not a list of strings"),
    )
    return [
        [
            coalesce("_failure", type_error_outcome.otherwise(vocabulary.OK)).alias(
                "outcome"
            ),
            *ANSWER_FIELDS,
        ],
        [
            "outcome",
            *(when(is_ok, value).alias(name) for name, value in answer.items()),
            when(col("outcome") == vocabulary.UNSTORABLE, error_message).alias(
                "mistyped"
            ),
        ],
    ]


def reply_skills(replies: DataFrame) -> DataFrame:
    """Count the mentions of each normalized skill name in each distinct call's answer."""
    return (
        parse_replies(deduplicate_calls(replies.filter(was_answered())))
        .select(
            "reply_id",
            "model_name",
            explode(normalize_skills(col("skills"))).alias("skill_name"),
        )
        .groupBy("reply_id", "model_name", "skill_name")
        .agg(count("*").alias("mentions"))
    )


def failure_report(replies: DataFrame) -> DataFrame:
    """Count calls by model, attempt and outcome, with each outcome's share of calls for that model and attempt."""
    counts = (
        parse_replies(deduplicate_calls(replies))
        .groupBy("model_name", "attempt", "outcome")
        .agg(
            count("*").alias("calls"),
            count_if(col("http_status") == vocabulary.HTTP_RATE_LIMITED).alias(
                "rate_limited"
            ),
            avg("latency_ms").alias("mean_latency_ms"),
        )
    )
    share = col("calls") / F.sum("calls").over(
        Window.partitionBy("model_name", "attempt")
    )
    return counts.select(
        "model_name",
        "attempt",
        "outcome",
        "calls",
        share.alias("share"),
        "rate_limited",
        "mean_latency_ms",
    )


def models_by_provider(replies: DataFrame) -> DataFrame:
    """Summarize usage by provider and model. The provider is the part of the model name before the first slash."""
    model_name = col("model_name")
    provider = when(
        model_name.contains("/"), substring_index(model_name, "/", 1)
    ).otherwise("unknown")
    calls = deduplicate_calls(
        replies.select(
            "reply_id", model_name, "called_at", was_answered().alias("answered")
        )
    )
    return (
        calls.groupBy(provider.alias("provider"), model_name)
        .agg(
            count("*").alias("calls"),
            count_if("answered").alias("answered"),
            F.max("called_at").alias("last_called_at"),
        )
        .orderBy("provider", model_name)
    )
