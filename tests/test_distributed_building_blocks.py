"""Tests for ordering, skew-aware joins and connected components against brute-force baselines on skewed data."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, rand, spark_partition_id

from guildbook.operators import ordering
from guildbook.operators.components import with_component
from guildbook.operators.joins import skew_aware_join, prefilter_by_keys
from tests.support import (
    create_dataframe,
    simulate_executor_loss,
    settings,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def history() -> list[tuple]:
    """Return sorted (key, step, label) rows. Hot key 5 spans several partitions and has a long run of one label."""
    rng = random.Random(2)
    rows = [
        (5 if rng.random() < 0.7 else rng.randrange(12), step, rng.choice("aab"))
        for step in range(600)
    ]
    return sorted(
        (key, step, "a" if key == 5 and 100 < step < 500 else label)
        for key, step, label in rows
    )


@pytest.fixture
def rows(spark, history):
    return create_dataframe(
        spark,
        "key int, step int, label string",
        random.Random(0).sample(history, len(history)),
    )


def group_by_key(history: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(history, key=lambda row: row[0])]


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_global_row_numbers(rows, history):
    numbered_df = ordering.with_row_number(rows, [desc("key"), "step"], first=10)
    expected = sorted(history, key=lambda row: (-row[0], row[1]))
    assert [tuple(row) for row in numbered_df.collect()] == [
        (*row, i) for i, row in enumerate(expected, start=10)
    ]


def test_row_numbers_are_stable_after_executor_loss(spark, rows):
    numbered_df = ordering.with_row_number(
        rows.withColumn("draw", rand()).repartition(3), ["draw", "step"]
    )
    before = collect_sorted_tuples(numbered_df)
    simulate_executor_loss(spark)
    assert collect_sorted_tuples(numbered_df) == before


def test_row_numbers_per_key(rows, history):
    numbered_df = ordering.with_row_number_per_key(rows, "key", ["step"], first=0)
    assert collect_sorted_tuples(numbered_df) == [
        (*row, i) for group in group_by_key(history) for i, row in enumerate(group)
    ]
    assert largest_partition_fraction(numbered_df.filter("position >= 0")) < 0.3


def test_preceding_sums_carry_across_partitions(rows, history):
    summed_df = ordering.with_preceding_sums(rows, "key", ["step"], steps="step")
    assert collect_sorted_tuples(summed_df) == [
        (*row, sum(step for _, step, _ in group[:i]))
        for group in group_by_key(history)
        for i, row in enumerate(group)
    ]


def test_previous_non_null_carries_across_all_null_partitions(rows, history):
    marked_df = rows.withColumn("mark", expr("if(label = 'b', step, NULL)"))
    expected = [
        (
            key,
            step,
            max(
                (prev_step for _, prev_step, label in group[:i] if label == "b"),
                default=None,
            ),
        )
        for group in group_by_key(history)
        for i, (key, step, _) in enumerate(group)
    ]
    filled_df = ordering.with_previous_non_null(
        marked_df, "key", ["step"], "mark", "seen"
    )
    assert collect_sorted_tuples(filled_df, "key", "step", "seen") == expected


def test_groups_consecutive_rows_by_label(rows, history):
    expected = []
    for group in group_by_key(history):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[2])]
        for run_number, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], None]), start=1
        ):
            expected.append(
                (
                    run[0][0],
                    run_number,
                    run[0][2],
                    len(run),
                    run[0][1],
                    run[-1][1],
                    next_run and next_run[0][1],
                )
            )
    actual_df = ordering.group_consecutive_rows(
        rows, "key", ["step"], "label"
    ).selectExpr(
        "key",
        "stretch",
        "label",
        "length",
        "first.step AS first",
        "last.step AS last",
        "following.step AS following",
    )
    assert collect_sorted_tuples(actual_df) == expected


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("key", [None, "key"])
def test_as_of_join(spark, key, forward):
    rng = random.Random(4)
    probes, events = (
        [(rng.randrange(40), id_, rng.choice([1, 1, 1, 2, 3])) for id_ in range(size)]
        for size in (300, 25)
    )

    def find_nearest_event_id(time: int, group: int) -> int | None:
        candidates = [
            event
            for event in events
            if (event[0] >= time if forward else event[0] <= time)
        ]
        candidates = [event for event in candidates if key is None or event[2] == group]
        return (min if forward else max)(candidates)[1] if candidates else None

    input_dfs = (
        create_dataframe(spark, "time int, id int, key int", records)
        for records in (probes, events)
    )
    joined_df = ordering.as_of_join(
        *input_dfs, "time", tie="id", key=key, forward=forward
    )
    expected = [
        (id_, find_nearest_event_id(time, group)) for time, id_, group in probes
    ]
    assert (
        collect_sorted_tuples(joined_df.selectExpr("id", "matched.id AS event"))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, how):
    facts_df = spark.range(5_000).selectExpr(
        "id",
        "CASE id % 5 WHEN 0 THEN id WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE 10 END AS key",
    )
    lookup_df = spark.range(0, 5_000, 2).selectExpr("id AS key", "id * 2 AS value")
    assert collect_sorted_tuples(
        skew_aware_join(facts_df, lookup_df, "key", how, spread_by="id")
    ) == collect_sorted_tuples(facts_df.join(lookup_df, "key", how))


def test_skew_aware_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, id, 7) AS key")
    assert (
        largest_partition_fraction(
            skew_aware_join(
                facts_df, spark.range(30_000).toDF("key"), "key", spread_by="id"
            )
        )
        < 0.5
    )


def test_prefilter_applies_only_when_keys_fit_broadcast_threshold(spark):
    large_df = spark.range(10_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert prefilter_by_keys(large_df, spark.range(3), "id").count() == 3
        assert prefilter_by_keys(large_df, spark.range(5_000), "id") is large_df


def test_connected_components_of_chain_star_and_isolated_node(spark):
    edges = [(node, node + 1) for node in range(199)] + [
        (200, node) for node in range(200, 260)
    ]
    labeled_df = with_component(
        spark.range(261).toDF("node"),
        create_dataframe(spark, "a bigint, b bigint", edges),
    )
    components_df = (
        labeled_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert collect_sorted_tuples(components_df) == [
        (0, 199, 200),
        (200, 259, 60),
        (260, 260, 1),
    ]
