"""Normalize user-entered text: missing values, whitespace, member names and skill names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    transform,
    translate,
    unhex,
    when,
)

# Missing-value markers used by spreadsheets and data tools.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace (highest code point U+3000) and the separators U+001C to U+001F, as a string and as a regex.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_PLAIN_WORDS = r"\A[A-Za-z]++(?: [A-Za-z]++)*+\z"
_CASED_LETTERS = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+"


def value_of(cell: Column, missing_tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of ``missing_tokens`` with null."""
    return when(~cell.isin(*missing_tokens), cell)


def strip(text: Column) -> Column:
    """Trim all Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_name(name: Column) -> Column:
    """Return a member's canonical name: collapse whitespace and capitalize after every uncased character.

    ``initcap`` capitalizes only after a space, which is enough for plain words. In other names, spaces are temporarily
    replaced with tabs and each run of letters is prefixed with a space, so ``o'neil`` becomes ``O'Neil``.
    """
    tab_separated = regexp_replace(strip(name), f"{SPACE}+", "\t")
    title_cased = initcap(regexp_replace(tab_separated, _CASED_LETTERS, " $0"))
    return when(name.rlike(_PLAIN_WORDS), initcap(name)).otherwise(
        translate(title_cased, "\t ", " ")
    )


def normalize_skill(skill: Column) -> Column:
    """Trim and lowercase a skill name to match the skill dictionary."""
    return lower(strip(skill))


def normalize_skills(skills: Column) -> Column:
    """Normalize an array of skill names, dropping blanks and keeping duplicates."""
    return array_remove(transform(skills, normalize_skill), "")


def words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return regexp_extract_all(lower(text), lit(f"{LETTER_OR_DIGIT}+"), 0)


def fingerprint(text: Column) -> Column:
    """Return a 32-byte SHA-256 hash to use as a grouping or join key without shuffling the full text."""
    return unhex(sha2(text, 256))
