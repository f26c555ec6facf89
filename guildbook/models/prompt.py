"""Load a run's prompt from a versioned config table, a JSON file or the built-in default."""

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from guildbook.functions.prompts import (
    TEMPLATE_PATTERN,
    fill_template,
    is_valid_template,
    split_template,
)
from guildbook.models.base import request_key_columns
from guildbook.sources import filesystem


@dataclass(frozen=True)
class Prompt:
    """A system message, sent verbatim, and a template for the user message (see ``functions.prompts``)."""

    version: str
    system_context: str | None
    template: str

    def __post_init__(self):
        if not re.fullmatch(TEMPLATE_PATTERN, self.template):
            raise ValueError(
                f"Prompt {self.version} has a brace that is neither doubled nor part of {{bio}}"
            )

    def requests(self, bios: DataFrame) -> DataFrame:
        """Build the system and user messages for each ``bio_text``."""
        return bios.select(
            *request_key_columns(bios),
            lit(self.system_context).cast("string").alias("system_message"),
            fill_template(split_template(lit(self.template)), col("bio_text")).alias(
                "user_message"
            ),
        )


DEFAULT_PROMPT = Prompt(
    version="built-in",
    system_context="You help a professional association see what its members can offer and what they need.",
    template="""A member wrote this about themselves:

{bio}

Reply with one JSON object and nothing else, shaped like this:
{{"skills": ["..."], "persona": "...", "confidence_score": 0, "reasoning": "..."}}

skills: the tools, subjects and people skills that the text shows.
persona: "Mentor Material" if they are seasoned and ready to guide others, "Needs Guidance" if they
ask for support, "Active Learner" if they are busy studying, "Expert Contributor" if they build or
research at a high level, "Passive" if they show little interest.
confidence_score: from 0 for a guess to 100 for a text that leaves no doubt.
reasoning: one sentence on why you chose the persona.""",
)


def prompt_from_table(configs: DataFrame, version: str) -> Prompt:
    """Load a prompt version from a ``prompt_configs`` table. Raises ``LookupError`` if it is missing or invalid."""
    is_valid_match = (col("prompt_version") == version) & is_valid_template(
        col("enrichment_prompt")
    )
    config = configs.filter(is_valid_match).first()
    if config is None:
        raise LookupError(f"Prompt {version} is absent, or its template is invalid")
    return Prompt(version, config.system_context, config.enrichment_prompt)


def prompt_from_file(spark: SparkSession, path: str) -> Prompt:
    """Load a prompt from a JSON file with ``enrichment_prompt`` and optional ``system_context`` and ``prompt_version``.

    The version defaults to the file name.
    """
    filesystem.require_exists(spark, path)
    config = json.loads(filesystem.read_text(spark, path))
    version = config.get("prompt_version", path.rpartition("/")[2])
    return Prompt(version, config.get("system_context"), config["enrichment_prompt"])
