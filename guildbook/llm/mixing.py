"""Mix sources to target weights by weighted sampling without replacement, using only built-in Spark functions.

A source whose target exceeds its size is first repeated for as many full epochs as fit. To fill the remainder, each
document gets an exponential sampling key divided by its quality (Efraimidis and Spirakis, 2006). Each source's
documents are sorted by key and selected while their cumulative word count is within budget. This repeats for documents
that fit the remaining budget, until none do. Sorts and cumulative sums are range-partitioned, so neither a heavily
skewed source nor millions of sources end up on a single executor.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    xxhash64,
)

from guildbook.llm.corpus import WORD, let, row_key, take_rows, text_or_empty
from guildbook.operators.joins import skew_aware_join, union_all
from guildbook.operators.ordering import with_row_number, with_preceding_sums
from guildbook.parallelism import ensure_min_partitions
from guildbook.sources.scratch import stage

MIN_QUALITY = 1e-3


def prose_quality(text: Column) -> Column:
    """Score text from 0 to 1 by lexical diversity (Herdan's C, which is insensitive to length), penalizing symbols."""

    def compute_score(words: Column) -> Column:
        diversity = log(size(array_distinct(words)) + 2) / log(size(words) + 2)
        symbols_per_word = regexp_count(text, lit("[#*$%&|<>!]")) / (size(words) + 1)
        return diversity * diversity / (1 + 4 * symbols_per_word)

    return let(regexp_extract_all(text, lit(WORD), 0), compute_score)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weights`` round-robin, in code point order with nulls last."""
    sources_df = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], first=0
    )
    weight_index = (col("position") % len(weights)).cast("int")
    return sources_df.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` to include, given ``weights`` with ``source`` and ``weight``.

    The total budget, ``share`` times the corpus word count, is split across sources by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed. Documents are never split, so a source misses
    its target by at most half a document. ``quality`` is an expression over ``docs`` (default: ``prose_quality``).

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken`` (words across all copies), ``copies``,
    ``source`` and ``row_key``. The result depends only on the rows and ``seed``, not on row order or partitioning.

    Null text has no words, long text is not truncated, and a null source is treated as a regular source. Sources without
    a positive weight are not sampled. Null, NaN and below-minimum quality scores are set to ``MIN_QUALITY``. Rows with a
    null or duplicate ID are treated as separate documents. Other columns are ignored. Empty input returns no rows.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError("share must not be negative and max_epochs must be at least 1")
    keyed_df = stage(
        _compute_sampling_keys(
            docs, prose_quality(text_or_empty()) if quality is None else quality, seed
        )
    )
    sizes_df = keyed_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets_df = stage(_allocate_targets(sizes_df, weights, share, max_epochs))

    cumulative_df = with_preceding_sums(
        keyed_df, "origin", ["draw", "row_key", "place"], words_before="size"
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_budget = col("target") - epochs * col("source_size") - col("words_before")
    budgeted_df = stage(
        skew_aware_join(
            cumulative_df, targets_df, "origin", spread_by="row_key", keys=keyed_df
        ).withColumn("room", remaining_budget)
    )
    budgeted_df = budgeted_df.withColumn(
        "ticket", struct("origin", "words_before", "size")
    )
    additional_df = stage(
        _fill_remaining_budget(budgeted_df).withColumn("is_late_pick", lit(True))
    )
    budgeted_df = skew_aware_join(
        budgeted_df, additional_df, "ticket", "left", spread_by="row_key"
    )
    copies = epochs + expr("size > 0 AND (size <= room OR is_late_pick IS TRUE)").cast(
        "bigint"
    )
    return budgeted_df.select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "origin.source",
        "row_key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs``, with all its columns, as many times as the ``plan_mix`` result specifies."""
    selected_df = plan.filter("copies > 0").select(
        "row_key", explode(sequence(lit(1), "copies"))
    )
    return take_rows(docs, selected_df, row_key("source"))


def _null_safe_source() -> Column:
    """Wrap ``source`` in a struct for use as a null-safe join and sort key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _compute_sampling_keys(docs: DataFrame, quality: Column, seed: int) -> DataFrame:
    """Compute each row's word count and exponential sampling key. Hashing keeps task retries deterministic."""
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY))
    scored_df = ensure_min_partitions(docs).select(
        row_key("source"),
        _null_safe_source(),
        regexp_count(text_or_empty(), lit(WORD)).cast("bigint").alias("size"),
        weight.alias("quality"),
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "row_key"), 12) + 0.5) / float(
        2**52
    )
    # This ID only breaks ties so that duplicate rows can be split up; their order does not affect the result.
    tiebreaker = monotonically_increasing_id().alias("place")
    return scored_df.select(
        "row_key",
        "origin",
        "size",
        (-log(uniform) / col("quality")).alias("draw"),
        tiebreaker,
    )


def _fill_remaining_budget(budgeted_docs: DataFrame) -> DataFrame:
    """Return the ``ticket`` of each document selected after the first one that exceeds its source's budget.

    Greedily fill the remaining budget in sampling key order with documents that are short enough, repeating until none
    fit. Each pass roughly halves the remaining budget. Finally, add the shortest unselected document if that brings the
    total closer to the target.
    """
    exceeds_budget = expr("size > greatest(room, 0)")
    skipped_df = pending_df = budgeted_docs.filter(exceeds_budget).select(
        "origin", "ticket", "size", "room"
    )
    selections = [pending_df.limit(0)]
    while True:
        budgets_df = stage(
            pending_df.groupBy("origin").agg(
                F.max("room").alias("left"), F.min("size").alias("shortest")
            )
        )
        if budgets_df.filter("shortest <= left").isEmpty():
            break
        candidates_df = skew_aware_join(
            pending_df, budgets_df, "origin", spread_by="ticket"
        ).filter("size <= left")
        cumulative_df = with_preceding_sums(
            candidates_df, "origin", ["ticket.words_before"], ahead="size"
        )
        cumulative_df = stage(
            cumulative_df.selectExpr("origin", "ticket", "size", "left - ahead AS room")
        )
        selections = [*selections, cumulative_df.filter(~exceeds_budget)]
        pending_df = cumulative_df.filter(exceeds_budget)

    selected_df = union_all(selections).selectExpr("ticket", "size AS picked_words")
    shortfalls_df = (
        skipped_df.join(selected_df, "ticket", "left")
        .groupBy("origin")
        .agg(
            expr("max(room) - coalesce(sum(picked_words), 0) AS left"),
            expr(
                "min(struct(size, ticket)) FILTER (WHERE picked_words IS NULL) AS shortest"
            ),
        )
    )
    return selected_df.select("ticket").union(
        shortfalls_df.filter("shortest.size < 2 * left").select("shortest.ticket")
    )


def _allocate_targets(
    source_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a shared scale factor, capped at its ceiling.

    Sources saturate in order of ceiling-to-weight ratio. Each source gives a candidate scale by assuming that exactly
    the preceding sources are saturated. Every candidate is a lower bound, and the one for the first unsaturated source
    is exact, so the maximum is the correct scale.
    """
    source_weights_df = weights.groupBy(_null_safe_source()).agg(
        F.sum(nanvl(col("weight").cast("double"), lit(0.0))).alias("weight")
    )
    sources_df = stage(
        source_sizes.join(source_weights_df, "origin", "left").withColumn(
            "ceiling", col("source_size") * max_epochs
        )
    )
    total_words, total_weight = sources_df.selectExpr(
        "sum(source_size)", "sum(weight) FILTER (WHERE weight > 0)"
    ).first()
    scale = 0.0
    if total_weight:
        weighted_df = sources_df.filter("weight > 0").withColumn("corpus", lit(0))
        sort_keys = [col("ceiling") / col("weight"), "origin"]
        cumulative_df = with_preceding_sums(
            weighted_df, "corpus", sort_keys, full_words="ceiling", full_weight="weight"
        )
        remaining_weight = greatest(total_weight - col("full_weight"), "weight")
        scale = cumulative_df.agg(
            F.max((share * total_words - col("full_words")) / remaining_weight)
        ).first()[0]
    target = least(col("ceiling").cast("double"), greatest("weight", lit(0.0)) * scale)
    return sources_df.select("origin", "source_size", target.alias("target"))
