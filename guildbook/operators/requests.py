"""Render a model request for each member and prompt version, to compare versions offline."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from guildbook.functions.prompts import fill_template, is_valid_template, split_template
from guildbook.models import DEFAULT_PROMPT
from guildbook.operators.joins import fits_broadcast
from guildbook.parallelism import get_shuffle_partitions

logger = logging.getLogger(__name__)


def render_requests(members: DataFrame, configs: DataFrame | None = None) -> DataFrame:
    """Render one request per member and valid ``prompt_configs`` row, using the default prompt if ``configs`` is None.

    Invalid templates are logged and skipped.
    """
    if configs is None:
        prompts = members.withColumns(
            {
                "prompt_version": lit(DEFAULT_PROMPT.version),
                "system_context": lit(DEFAULT_PROMPT.system_context),
                "pieces": split_template(lit(DEFAULT_PROMPT.template)),
            }
        )
    else:
        prompts = _cross_join_prompts(members, _filter_valid_configs(configs))
    return prompts.select(
        "member_id",
        "prompt_version",
        col("system_context").alias("system_message"),
        fill_template(col("pieces"), col("bio_or_comment")).alias("user_message"),
    )


def _filter_valid_configs(configs: DataFrame) -> DataFrame:
    template = col("enrichment_prompt")
    for config in (
        configs.filter(~is_valid_template(template))
        .select("prompt_version")
        .toLocalIterator()
    ):
        logger.warning(
            "Prompt %s has no template, or a stray brace in it, and is skipped",
            config.prompt_version,
        )
    return configs.filter(is_valid_template(template)).withColumn(
        "pieces", split_template(template)
    )


def _cross_join_prompts(members: DataFrame, configs: DataFrame) -> DataFrame:
    """Cross join members with templates, sending broadcastable templates as one scalar to avoid shuffling members.

    If the templates are too large, members are hashed into even shards and the templates are replicated to each.
    """
    if fits_broadcast(configs):
        return members.select(
            "*", inline(configs.agg(collect_list(struct(*configs.columns))).scalar())
        )
    num_shards = get_shuffle_partitions(members)
    replicated = configs.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    return members.withColumn("shard", pmod(F.hash("member_id"), lit(num_shards))).join(
        replicated, "shard"
    )
