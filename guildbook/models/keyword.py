"""A rule-based stub model for testing jobs when no language model is available."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    expr,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    struct,
    to_json,
    when,
)

from guildbook import vocabulary
from guildbook.functions.text import LETTER_OR_DIGIT
from guildbook.models.base import CallPolicy, ModelUnavailable, request_key_columns

DEFAULT_SKILLS = (
    "python",
    "sql",
    "statistics",
    "machine learning",
    "derivatives",
    "options",
    "mentoring",
    "teaching",
)
DEFAULT_PERSONA_KEYWORDS = {
    vocabulary.MENTOR: (
        "mentee",
        "happy to",
        "glad to",
        "trained",
        "coached",
        "office hours",
        "juniors",
    ),
    vocabulary.SEEKER: (
        "mentor me",
        "struggling",
        "get lost",
        "need guidance",
        "need help",
        "no idea",
        "new to",
    ),
    vocabulary.LEARNER: (
        "course on",
        "studying",
        "exam in",
        "my notes",
        "first project",
        "interning",
    ),
    vocabulary.EXPERT: (
        "built",
        "designed",
        "maintain",
        "research",
        "journal",
        "published",
        "wrote",
    ),
}


@dataclass(frozen=True)
class KeywordModel:
    """Extracts the ``skills`` mentioned in a bio and picks the persona whose keywords (``cues``) match most often.

    Both must be lowercase. A bio with no persona keywords is classified as passive, and confidence increases with the
    number of matches. This exercises the data flow; it does not interpret text as a language model does.
    """

    skills: Sequence[str] = DEFAULT_SKILLS
    cues: Mapping[str, Sequence[str]] = field(
        default_factory=DEFAULT_PERSONA_KEYWORDS.copy
    )
    name: str = "keyword"

    def check(self) -> None:
        """Validate that the skills, the personas and each persona's keywords are non-empty."""
        if not (self.skills and self.cues and all(self.cues.values())):
            raise ModelUnavailable(
                "A keyword model needs skills, and cues for each of its personas"
            )

    def answer(
        self, requests: DataFrame, attempt: int, policy: CallPolicy
    ) -> DataFrame:
        """Reply to every request with a well-formed JSON object."""
        bio = lower("bio_text")
        skills = array_distinct(
            regexp_extract_all(
                bio,
                lit(f"{_build_phrase_pattern(self.skills)}(?!{LETTER_OR_DIGIT})"),
                0,
            )
        )
        persona_scores = [
            struct(
                regexp_count(bio, lit(_build_phrase_pattern(keywords))).alias("cues"),
                lit(persona).alias("persona"),
            )
            for persona, keywords in self.cues.items()
        ]
        reply = struct(
            "skills",
            when(col("best.cues") > 0, col("best.persona"))
            .otherwise(vocabulary.PASSIVE)
            .alias("persona"),
            expr(
                "least(95, 20 + 30 * best.cues + 10 * array_size(skills)) AS confidence_score"
            ),
            expr(
                "format_string('Cues found: %d; skills found: %d.', best.cues, array_size(skills)) AS reasoning"
            ),
        )
        return requests.withColumns(
            {"skills": skills, "best": array_max(array(*persona_scores))}
        ).select(
            *request_key_columns(requests),
            lit(vocabulary.HTTP_OK).alias("http_status"),
            to_json(reply).alias("reply_text"),
        )


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    """Build a regex that matches any of the phrases at the start of a word, preferring the longest."""
    return f"(?<!{LETTER_OR_DIGIT})(?:{'|'.join(map(re.escape, sorted(phrases, key=len, reverse=True)))})"
