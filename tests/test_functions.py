"""Check column functions against Python's standard library and manually computed values."""

import random
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, when

from guildbook.functions import filters, prompts, text
from guildbook.functions.dates import DATE_FORMATS, normalize_date
from guildbook.functions.ranking import ranking_score
from guildbook.operators.duplicates import match_key
from tests.support import (
    at,
    apply_column_function,
    create_dataframe,
    collect_sorted_tuples,
)

NAME_CHARACTERS = "abZY '’-_.2éÖßǆﬁıİдЖΩ太📈\u0301\t\n\x1c\x85\u00a0\u2003\u3000\u200b"


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text(NAME_CHARACTERS, max_size=12), min_size=100, max_size=200
    )
)
def test_name_and_skill_normalization_matches_python(spark, texts):
    normalized = apply_column_function(
        spark,
        lambda col: array(text.normalize_name(col), text.normalize_skill(col)),
        texts,
    )
    assert normalized == [
        [" ".join(value.split()).title(), value.strip().lower()] for value in texts
    ]


def test_normalize_name_examples(spark):
    examples = {
        "  aNN   lee ": "Ann Lee",
        "o'neil": "O'Neil",
        "mary-jane": "Mary-Jane",
        "a_b2c": "A_B2C",
        "McDONALD": "Mcdonald",
        "ΟΔΥΣΣΕΑΣ ΛΑΣ": "Οδυσσεας Λας",
        " \u00a0": "",
        None: None,
    }
    assert apply_column_function(spark, text.normalize_name, list(examples)) == list(
        examples.values()
    )


def test_only_exact_missing_value_tokens_become_null(spark):
    assert apply_column_function(
        spark, text.value_of, ["NA", "", None, " NA", "na", " "]
    ) == [None, None, None, " NA", "na", " "]


def test_date_parsing_matches_strptime(spark):
    def parse_with_strptime(raw_date: str) -> date | None:
        for date_format in DATE_FORMATS:
            try:
                return datetime.strptime(raw_date.strip(), date_format).date()
            except ValueError:
                pass

    rng = random.Random(3)
    numbers = "0 00 1 02 9 12 13 29 30 31 68 69 99 001 0000 0001 1582 1900 2024 2025 9999 20245".split()
    fields = [*numbers, "Feb", "sEP", "May", "June"]
    raw_dates = [
        rng.choice(["-", "-", "/", ".", " ", "\t\u00a0"]).join(rng.choices(fields, k=3))
        for _ in range(30_000)
    ]
    raw_dates += [" 2024-06-12\n", "2024-06-12 10:00", "2024-06-12T", "1582-10-10", ""]
    expected = list(map(parse_with_strptime, raw_dates))
    assert sum(parsed_date is not None for parsed_date in expected) > 200
    assert apply_column_function(spark, normalize_date, raw_dates) == expected


def test_invalid_date_falls_back_to_next_format(spark):
    formats = ("%d/%m/%Y", "%Y-%m-%d", "%m/%d/%Y", "%Y%m%d", "%d%m%Y")
    raw_dates = ["03/04/2025", "12/25/2024", "13/25/2024", "20241225", "25122024"]
    christmas = date(2024, 12, 25)
    parsed_dates = apply_column_function(
        spark, lambda col: normalize_date(col, formats), raw_dates
    )
    assert parsed_dates == [date(2025, 4, 3), christmas, None, christmas, christmas]


def test_date_digits_must_be_ascii(spark):
    assert apply_column_function(
        spark, normalize_date, ["２０２４-06-12", "12/05/24"]
    ) == [None, date(2024, 5, 12)]


@pytest.mark.parametrize(
    "confidence, days, skills, expected",
    [
        (0.9, 0, 5, 0.9),
        (0.8, 182.5, 3, 0.32),
        (0.8, None, 0, 0.2),
        (1.0, 1000, 9, 0.1),
        (1.0, -365, 5, 2.0),
    ],
)
def test_ranking_score(spark, confidence, days, skills, expected):
    score = ranking_score(lit(confidence), lit(days).cast("double"), lit(skills))
    assert spark.range(1).select(score).first()[0] == pytest.approx(expected)


def test_boundary_day_passes_date_filter_but_not_midday_timestamp_filter(spark):
    dates_df = create_dataframe(
        spark,
        "last_active_date date",
        [(date(2025, 5, 31),), (date(2025, 6, 1),), (date(2025, 6, 2),), (None,)],
    )
    noon = at("2025-07-01 12:00")
    midnight = at("2025-07-01")
    assert dates_df.filter(filters.active_since_day(lit(30), noon)).count() == 2
    assert dates_df.filter(filters.active_since_instant(30, noon)).count() == 1
    assert dates_df.filter(filters.active_since_instant(30, midnight)).count() == 2
    assert dates_df.filter(filters.active_since_day(lit(0), noon)).count() == 4


def test_location_filter_supports_sql_like_wildcards(spark):
    rng = random.Random(5)
    cases = [
        (
            key,
            "".join(rng.choices("aB%_\\.(\n📈É", k=rng.randint(1, 4))),
            "".join(rng.choices("Ab%_\\.(\n📈é", k=8)),
            "",
        )
        for key in range(2_000)
    ]
    df = create_dataframe(
        spark, "key int, place string, bio_or_comment string, member_name string", cases
    )
    wildcards = {"%": ".*", "_": "."}
    expected = [
        (key,)
        for key, location, bio, _ in cases
        if re.search(
            "".join(wildcards.get(char, re.escape(char)) for char in location.lower()),
            bio.lower(),
            re.DOTALL,
        )
    ]
    assert (
        collect_sorted_tuples(
            df.filter(
                filters.matches_location(filters.build_location_pattern(F.col("place")))
            ),
            "key",
        )
        == expected
    )


def test_location_wildcards_avoid_catastrophic_backtracking(spark):
    df = create_dataframe(
        spark, "bio_or_comment string, member_name string", [("a" * 200_000, "")]
    )
    assert df.filter(
        filters.matches_location(filters.build_location_pattern(lit("a%a%a%a%a%b")))
    ).isEmpty()


def test_template_rendering_matches_str_format(spark):
    bio = "{bio} {{ 100% \\1 $1"

    def render_with_python(template: str) -> str | None:
        try:
            return template.format(bio=bio)
        except (ValueError, LookupError):
            return None

    def render_with_spark(template):
        return when(
            prompts.is_valid_template(template),
            prompts.fill_template(prompts.split_template(template), lit(bio)),
        )

    rng = random.Random(7)
    templates = [
        "".join(rng.choices(["{", "}", "{{", "}}", "{bio}", "bio", "\n"], k=i % 7))
        for i in range(2_000)
    ]
    assert apply_column_function(spark, render_with_spark, templates) == list(
        map(render_with_python, templates)
    )


def test_match_key_ignores_case_accents_punctuation_and_order(spark):
    names = ["Zoë O'Brien", "o brien, ZOE\u0308", "Ann Ann 2", "Й", "?!"]
    assert apply_column_function(spark, match_key, names) == [
        "brien o zoe",
        "brien o zoe",
        "2 ann ann",
        "и",
        "",
    ]
