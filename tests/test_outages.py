"""Tests for the circuit breaker under simulated outages. Members, bios and model responses are synthetic."""

import json
import random
from dataclasses import dataclass, field, replace

import pytest
from pyspark.sql import DataFrame

from guildbook.jobs import runs, submissions, upload_runs
from guildbook.jobs.updates import RunHalted, highest_ids
from guildbook.models import CallPolicy, CircuitBreaker
from guildbook.operators import audits
from guildbook.operators.cleaning import clean_profiles
from guildbook.operators.enrichment import Enricher
from guildbook.operators.outages import enrich_until_outage, find_first_breaker_trips
from guildbook.plans.setting import REFERENCE_TIME
from guildbook.sources import tables
from guildbook.sources.store import Store
from tests.support import (
    collect_store_contents,
    create_dataframe,
    collect_sorted_tuples,
)

BREAKER = CircuitBreaker(window=4, failures=3, first_wave=4)


@dataclass
class FlakyModel:
    """Fake model that labels every bio "Active Learner" but returns HTTP 503 for bios starting with ``down_for``."""

    down_for: str | None = None
    asked: list[str] = field(default_factory=list)
    name: str = "flaky"

    def check(self) -> None:
        """Always pass; the simulated outage starts only after the health check."""

    def answer(
        self, requests: DataFrame, attempt: int, policy: CallPolicy
    ) -> DataFrame:
        bios = [bio for (bio,) in collect_sorted_tuples(requests, "bio_text")]
        self.asked += bios
        statuses = (
            503 if self.down_for and bio.startswith(self.down_for) else 200
            for bio in bios
        )
        responses = (
            json.dumps(
                {"persona": "Active Learner", "reasoning": bio, "skills": ["sql"]}
            )
            for bio in bios
        )
        schema = "bio_text string, http_status int, reply_text string"
        return create_dataframe(
            requests.sparkSession, schema, zip(bios, statuses, responses)
        )


def make_flaky_enricher(
    failing_prefix: str | None = None, breaker: CircuitBreaker | None = BREAKER
) -> Enricher:
    return Enricher(
        FlakyModel(failing_prefix), policy=CallPolicy(attempts=1, breaker=breaker)
    )


@pytest.mark.parametrize("window, failures", [(10, 5), (1, 1), (7, 7), (30, 12)])
def test_breaker_trips_match_sliding_window_failure_count(spark, window, failures):
    rng = random.Random(window)
    failure_flags = {
        run_id: [rng.random() < run_id / 60 for _ in range(rng.randrange(80))]
        for run_id in range(60)
    }
    rows = [
        (
            run_id,
            3 * position,
            position,
            "call_failed" if failed else rng.choice(["ok", "invalid_json"]),
        )
        for run_id, flags in failure_flags.items()
        for position, failed in enumerate(flags, 1)
    ]
    expected_trips = {
        run_id: [
            3 * position
            for position in range(1, len(flags) + 1)
            if sum(flags[:position][-window:]) >= failures
        ]
        for run_id, flags in failure_flags.items()
    }
    results_df = create_dataframe(
        spark, "run_id bigint, record_id bigint, place bigint, outcome string", rows
    )
    trips_df = find_first_breaker_trips(results_df, CircuitBreaker(window, failures))
    assert collect_sorted_tuples(trips_df) == [
        (run_id, record_ids[0])
        for run_id, record_ids in expected_trips.items()
        if record_ids
    ]


def test_failures_accumulate_across_batches_and_halted_run_stops_sending(
    spark, tmp_path
):
    rows = [
        (1, record_id, f"{'down' if record_id >= 2 else 'up'} {record_id}")
        for record_id in range(200)
    ]
    rows += [
        (2, record_id, f"{'down' if record_id % 2 else 'up'} {record_id}")
        for record_id in range(200, 240)
    ]
    enricher = make_flaky_enricher("down")
    records_df = create_dataframe(
        spark, "run_id bigint, record_id bigint, bio_or_comment string", rows
    )
    enriched_df, halts_df = enrich_until_outage(enricher, records_df, str(tmp_path))
    assert collect_sorted_tuples(halts_df) == [(1, 4)]
    assert collect_sorted_tuples(enriched_df.groupBy("run_id", "persona").count()) == [
        (2, "Active Learner", 20),
        (2, "Error", 20),
    ]
    assert sorted(int(bio.split()[1]) for bio in enricher.model.asked) == [
        *range(32),
        *range(200, 240),
    ]


def test_outage_leaves_run_in_progress_and_personas_unchanged_until_resumed(
    spark, tmp_path
):
    def load_bios(bios: list[str], enricher: Enricher) -> Store:
        lines = (f"Member {i},{bio} {i}" for i, bio in enumerate(bios))
        (tmp_path / "members.csv").write_text(
            "\n".join(["member_name,bio_or_comment", *lines])
        )
        return runs.enrich_uploads(
            spark,
            str(tmp_path / "members.csv"),
            str(tmp_path / "store"),
            enricher,
            REFERENCE_TIME,
        ).store

    default_breaker_enricher = make_flaky_enricher("down", breaker=CallPolicy().breaker)
    contents_before = collect_store_contents(
        load_bios(["first"] * 3 + ["down"] * 3, default_breaker_enricher)
    )
    assert [row[2] for row in contents_before["member_personas"]] == [
        "Active Learner"
    ] * 3 + ["Error"] * 3
    with pytest.raises(RunHalted, match="Run 2"):
        load_bios(["second"] + ["down"] * 5, make_flaky_enricher("down"))
    halted_store = Store.open(spark, str(tmp_path / "store"))
    assert collect_sorted_tuples(halted_store.runs, "run_id", "status") == [
        (1, "completed"),
        (2, "in_progress"),
    ]
    assert collect_store_contents(halted_store) | {
        "enrichment_runs": None
    } == contents_before | {"enrichment_runs": None}

    healthy_enricher = make_flaky_enricher()
    runs.resume_stopped_runs(halted_store, healthy_enricher)
    resumed_store = Store.open(spark, halted_store.path)
    assert sorted(healthy_enricher.model.asked) == [f"down {i}" for i in range(1, 6)]
    assert (
        collect_sorted_tuples(
            resumed_store.flagged_personas, "persona_type", "enrichment_version"
        )
        == [("Active Learner", 2)] * 6
    )
    assert (
        collect_sorted_tuples(resumed_store.runs, "status", "records_processed")
        == [("completed", 6)] * 2
    )


def test_resumed_upload_runs_match_uninterrupted_runs(spark, tmp_path):
    profiles = [
        (1, "Ann", "early"),
        (1, "Bo", "down 1"),
        (1, "Cy", "down 2"),
        (1, "Di", "down 3"),
        (2, "Bo", "later"),
    ]
    rows = [
        (record_id, upload_id, name, bio, None, None)
        for record_id, (upload_id, name, bio) in enumerate(profiles)
    ]
    records_df = clean_profiles(
        create_dataframe(spark, tables.RAW_PROFILES, rows), REFERENCE_TIME
    )
    empty_store = Store.open(spark, str(tmp_path / "store"), missing_ok=True)
    healthy_enricher = make_flaky_enricher()
    with pytest.raises(RunHalted):
        submissions.append_history(
            empty_store, records_df, make_flaky_enricher("down"), REFERENCE_TIME
        )
    pending_store = upload_runs.open_runs(
        empty_store, records_df, healthy_enricher, REFERENCE_TIME
    )
    baseline_store = upload_runs.finish_runs(
        pending_store.copy_to(str(tmp_path / "undisturbed")),
        make_flaky_enricher(breaker=None),
        REFERENCE_TIME,
    )

    halted_store = upload_runs.finish_runs(
        pending_store, make_flaky_enricher("down"), REFERENCE_TIME
    )
    assert (
        highest_ids(pending_store).persona_id == 5 and halted_store.members.count() == 4
    )
    assert collect_sorted_tuples(halted_store.runs, "run_id", "status") == [
        (1, "in_progress"),
        (2, "completed"),
    ]
    assert (
        collect_sorted_tuples(halted_store.personas, "reasoning") == [("later",)]
        and halted_store.links.count() == 1
    )
    assert collect_sorted_tuples(halted_store.read(upload_runs.RUN_HALTS)) == [
        (1, 3, REFERENCE_TIME)
    ]

    with pytest.raises(ValueError, match="flaky"):
        upload_runs.finish_runs(
            halted_store, replace(healthy_enricher, model=FlakyModel(name="another"))
        )
    resumed_store = upload_runs.finish_runs(
        Store.open(spark, halted_store.path), healthy_enricher, REFERENCE_TIME
    )
    assert sorted(healthy_enricher.model.asked) == ["down 1", "down 2", "down 3"]
    assert collect_store_contents(resumed_store) | {
        "processing_log": None
    } == collect_store_contents(baseline_store) | {"processing_log": None}
    assert collect_sorted_tuples(
        resumed_store.log.drop("log_id")
    ) == collect_sorted_tuples(baseline_store.log.drop("log_id"))
    assert audits.find_integrity_violations(resumed_store).isEmpty()
    assert (
        upload_runs.finish_runs(
            upload_runs.open_runs(resumed_store, records_df, healthy_enricher),
            healthy_enricher,
        )
        == resumed_store
    )
