"""Summary statistics for the store."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    when,
)

from guildbook import vocabulary
from guildbook.functions import filters
from guildbook.functions.dates import resolve_now
from guildbook.operators.joins import union_all
from guildbook.operators.ordering import with_row_number
from guildbook.operators.profiles import classified_members
from guildbook.sources.store import Store
from guildbook.sources.tables import STORED_TABLES

# Dashboard filter options: confidence slider values, in percent, and activity periods, in days.
CONFIDENCE_THRESHOLDS = range(0, 101, 5)
ACTIVITY_PERIODS = (30, 60, 90, 180)


def is_low_confidence(threshold: float = vocabulary.REVIEW_THRESHOLD) -> Column:
    """Return a predicate for rows whose confidence is strictly below the threshold."""
    return col("confidence_score") < threshold


def count_members(store: Store) -> DataFrame:
    """Count all members, classified or not."""
    return store.members.agg(count("*").alias("total_members"))


def count_table_rows(store: Store) -> DataFrame:
    """Count the rows in each of the six tables, and the persona rows flagged as current."""
    return union_all(
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            (
                "count_if(is_current) AS current_rows"
                if "is_current" in table.columns
                else "bigint(NULL) AS current_rows"
            ),
        )
        for table in STORED_TABLES
    )


def average_confidence(store: Store) -> DataFrame:
    """Return the mean confidence of all rows flagged as current, including fallback zeros; null if there are no rows."""
    return store.flagged_personas.agg(
        avg("confidence_score").alias("average_confidence")
    )


def count_low_confidence(store: Store) -> DataFrame:
    """Count the rows flagged as current whose confidence is below the review threshold."""
    return store.flagged_personas.filter(is_low_confidence()).agg(
        count("*").alias("low_confidence")
    )


def compute_persona_statistics(store: Store) -> DataFrame:
    """Compute each persona's size, mean confidence and low-confidence count, over all rows flagged as current."""
    return store.flagged_personas.groupBy("persona_type").agg(
        count("*").alias("member_count"),
        avg("confidence_score").alias("mean_confidence"),
        count_if(is_low_confidence()).alias("low_confidence"),
    )


def summarize_personas(store: Store) -> DataFrame:
    """Return the result of ``compute_persona_statistics`` with a ``position``, largest persona first."""
    return with_row_number(
        compute_persona_statistics(store), [desc("member_count"), "persona_type"]
    )


def top_skills(store: Store, limit: int = 10) -> DataFrame:
    """Return the skills with the most links. Links from every version are counted, so this is not a member count."""
    counts_by_id = (
        store.links.groupBy("skill_id").count().join(store.skills, "skill_id")
    )
    counts_by_name = counts_by_id.groupBy("skill_name").agg(
        F.sum("count").alias("links")
    )
    return counts_by_name.orderBy(desc("links"), "skill_name").limit(limit)


def compute_store_statistics(store: Store) -> DataFrame:
    """Return one nested record with the member count, persona sizes, mean confidence and top ten skills."""
    return count_members(store).select(
        "total_members",
        _collect_sorted_counts(
            compute_persona_statistics(store), "persona_type", "member_count"
        ).alias("persona_distribution"),
        average_confidence(store).scalar().alias("average_confidence"),
        _collect_sorted_counts(top_skills(store), "skill_name", "links").alias(
            "top_skills"
        ),
    )


def _collect_sorted_counts(
    counts: DataFrame, name_column: str, count_column: str
) -> Column:
    sorted_expr = f"sort_array(collect_list(struct(-{count_column} AS negated, {name_column} AS name)))"
    entries_expr = f"transform({sorted_expr}, item -> struct(item.name AS name, -item.negated AS count))"
    return counts.selectExpr(entries_expr).scalar()


def summarize_run(store: Store, enriched_count: int, failed_count: int) -> DataFrame:
    """Build the end-of-run report: record counts, then the store's personas, top skills and low-confidence count."""
    records = store.spark.range(1).selectExpr(
        "'records' AS section",
        f"stack(3, 'processed', {enriched_count + failed_count}L, 'enriched', {enriched_count}L, 'failed', {failed_count}L) AS (name, total)",
    )
    personas = compute_persona_statistics(store).selectExpr(
        "'persona' AS section",
        "persona_type AS name",
        "member_count AS total",
        "mean_confidence",
    )
    skills = top_skills(store).selectExpr(
        "'skill' AS section", "skill_name AS name", "links AS total"
    )
    review = count_low_confidence(store).selectExpr(
        "'review' AS section", "'low_confidence' AS name", "low_confidence AS total"
    )
    return union_all([records, personas, skills, review])


def compute_dashboard_filter_counts(
    store: Store, now: datetime | None = None
) -> DataFrame:
    """Count the mentors matching each combination of the dashboard's confidence and activity filters.

    Mentors are pre-aggregated by confidence and matching activity periods, so the filter combinations are
    evaluated against those counts rather than individual mentor rows.
    """
    now = resolve_now(now)
    period_conditions = {
        "any": lit(True),
        **{
            str(days): filters.active_since_instant(days, now)
            for days in ACTIVITY_PERIODS
        },
    }
    matching_periods = array_compact(
        array(*(when(condition, name) for name, condition in period_conditions.items()))
    )
    mentor_counts = (
        classified_members(store)
        .filter(filters.has_persona(vocabulary.MENTOR))
        .groupBy("confidence_score", matching_periods.alias("periods"))
        .count()
    )
    zero_fill_row = store.spark.range(1).select(
        lit(1.0), lit(list(period_conditions)), lit(0)
    )
    return (
        mentor_counts.union(zero_fill_row)
        .withColumn(
            "min_percent", expr(f"explode(array{tuple(CONFIDENCE_THRESHOLDS)})")
        )
        .filter("confidence_score >= min_percent / 100")
        .withColumn("active_within", explode("periods"))
        .groupBy("min_percent", "active_within")
        .agg(F.sum("count").alias("mentors"))
    )


def compare_models_and_prompts(store: Store) -> DataFrame:
    """Aggregate fallbacks, unlisted labels and confidence over all classifications, by model and prompt version."""
    persona = col("persona_type")
    count_conditions = {
        "classifications": lit(True),
        "fallbacks": persona.isin(*vocabulary.FALLBACK_PERSONAS),
        "unlisted": ~persona.isin(
            *vocabulary.FALLBACK_PERSONAS, *vocabulary.KNOWN_PERSONAS
        ),
        "low_confidence": is_low_confidence(),
    }
    run_metrics = store.personas.groupBy(col("enrichment_version").alias("run_id")).agg(
        F.sum("confidence_score").alias("confidence"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    return (
        run_metrics.join(store.runs, "run_id")
        .fillna("(none)", ["model_name", "prompt_version"])
        .groupBy("model_name", "prompt_version")
        .agg(
            count("*").alias("runs"),
            *(F.sum(name).alias(name) for name in count_conditions),
            expr("sum(confidence) / sum(classifications) AS mean_confidence"),
        )
    )
