"""End-to-end tests for jobs that write data, including failure recovery. Members and model responses are synthetic."""

import json
from dataclasses import replace
from datetime import date

import pytest

from guildbook.cli import main
from guildbook.jobs import exports, runs, submissions, upkeep
from guildbook.jobs.updates import highest_ids
from guildbook.models import KeywordModel, ModelUnavailable, ReplayModel
from guildbook.operators import audits, search, statistics
from guildbook.operators.enrichment import Enricher
from guildbook.operators.merges import LINK_KEY, UNSTORABLE_MESSAGE
from guildbook.operators.profiles import current_personas
from guildbook.plans.setting import (
    NO_WAIT_POLICY,
    REFERENCE_TIME,
    create_replay_enricher,
    load_submitted_records,
    create_working_copy,
)
from guildbook.sources import tables
from guildbook.sources.store import Store
from tests.support import (
    at,
    collect_store_contents,
    create_dataframe,
    read_json_lines,
    stop_at_commit,
    collect_sorted_tuples,
)

HEADER = "member_name,bio_or_comment,last_active_date\n"


@pytest.fixture
def enricher(spark) -> Enricher:
    responses = {
        "first": {
            "persona": "Mentor Material",
            "confidence_score": 90,
            "skills": ["Python", "SQL"],
        },
        "second": {
            "persona": "Mentor Material",
            "confidence_score": 80,
            "skills": [" python ", "python", "Risk", ""],
        },
        "mistyped": {"persona": None},
    }
    calls = [
        (call_id, bio, 1, "m", 200, json.dumps(response), 1, REFERENCE_TIME)
        for call_id, (bio, response) in enumerate(responses.items())
    ]
    return Enricher(
        ReplayModel(create_dataframe(spark, tables.MODEL_REPLIES, calls)),
        policy=NO_WAIT_POLICY,
    )


@pytest.fixture
def load(spark, tmp_path, enricher):
    """Provide a helper that writes the given lines to a CSV file and runs the enrichment job on it."""

    def run(lines: str, store: str = "store", **options) -> runs.RunReport:
        (tmp_path / "members.csv").write_text(HEADER + lines)
        options = {"enricher": enricher, "now": REFERENCE_TIME} | options
        return runs.enrich_uploads(
            spark, str(tmp_path / "members.csv"), str(tmp_path / store), **options
        )

    return run


def test_consecutive_runs_preserve_ids_and_history(load):
    later = at("2025-07-02")
    first_report = load("ann lee,first,2025-06-01\nBob,mistyped,\n")
    store = load("ANN  LEE,second,someday\n", now=later).store

    assert (first_report.run_id, first_report.enriched, first_report.failed) == (
        1,
        1,
        1,
    )
    assert collect_store_contents(store) == {
        "members": [
            (1, "Ann Lee", "second", None, "someday", REFERENCE_TIME, later),
            (2, "Bob", "mistyped", None, "nan", REFERENCE_TIME, REFERENCE_TIME),
        ],
        "skills": [
            (1, "python", None, REFERENCE_TIME),
            (2, "sql", None, REFERENCE_TIME),
            (3, "risk", None, later),
        ],
        "member_skills": [
            (1, 1, 1, 0.9, REFERENCE_TIME),
            (1, 1, 2, 0.8, later),
            (1, 2, 1, 0.9, REFERENCE_TIME),
            (1, 3, 2, 0.8, later),
        ],
        "member_personas": [
            (1, 1, "Mentor Material", 0.9, "", 1, False, REFERENCE_TIME),
            (2, 1, "Mentor Material", 0.8, "", 2, True, later),
        ],
        "enrichment_runs": [
            (
                1,
                REFERENCE_TIME,
                "replay",
                "built-in",
                1,
                "completed",
                "Successfully enriched 1 records, 1 failures",
            ),
            (
                2,
                later,
                "replay",
                "built-in",
                1,
                "completed",
                "Successfully enriched 1 records, 0 failures",
            ),
        ],
        "processing_log": [
            (1, 1, "Ann Lee", "ingestion", "success", None, REFERENCE_TIME),
            (2, 1, "Ann Lee", "enrichment", "success", None, REFERENCE_TIME),
            (3, 2, "Bob", "ingestion", "success", None, REFERENCE_TIME),
            (4, 2, "Bob", "enrichment", "error", UNSTORABLE_MESSAGE, REFERENCE_TIME),
            (5, 1, "Ann Lee", "ingestion", "success", None, later),
            (6, 1, "Ann Lee", "enrichment", "success", None, later),
        ],
    }
    assert (
        audits.find_integrity_violations(store).isEmpty()
        and audits.reconcile_runs(store).isEmpty()
    )
    assert search.find_mentors(store).first().skills == ["python", "risk", "sql"]
    assert search.find_mentors(store, current_skills_only=True).first().skills == [
        "python",
        "risk",
    ]
    assert (
        search.mentor_leaderboard(store).first().skills == "python, python, risk, sql"
    )
    assert tuple(statistics.top_skills(store).first()) == ("python", 2)


def test_interrupted_run_commits_only_run_record_and_completes_on_restart(
    spark, load, tmp_path
):
    lines = "Ann,first,2025-06-01\nBob,unknown bio,\nann,second,\n"
    with stop_at_commit(2):
        load(lines)
    interrupted_store = Store.open(spark, str(tmp_path / "store"))
    assert collect_sorted_tuples(interrupted_store.runs, "run_id", "status") == [
        (1, "in_progress")
    ]
    assert interrupted_store.members.isEmpty() and interrupted_store.log.isEmpty()

    restart_report = load(lines, now=at("2025-08-01"), load_key="july")
    assert collect_store_contents(restart_report.store) == collect_store_contents(
        load(lines, store="undisturbed").store
    )
    assert load(lines, load_key="july") == restart_report


def test_resume_completes_interrupted_load_without_source_file_or_model_calls(
    spark, load, enricher, tmp_path
):
    lines = "Ann,first,2025-06-01\nBob,unknown bio,\nann,second,\n"
    expected_store = load(lines, store="undisturbed").store
    with stop_at_commit(2):
        load(lines, load_key="july")
    (tmp_path / "members.csv").write_text(HEADER)
    interrupted_store = Store.open(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError, match="model replay"):
        runs.resume_stopped_runs(interrupted_store, Enricher(KeywordModel()))

    # This model has no recorded responses, so any repeated call would produce an error.
    empty_replay_enricher = replace(
        enricher, model=ReplayModel(tables.MODEL_REPLIES.empty(spark))
    )
    resumed_df = runs.resume_stopped_runs(
        interrupted_store, empty_replay_enricher, at("2025-08-01")
    )
    assert collect_sorted_tuples(resumed_df) == [
        (1, 1, "ok", "Mentor Material", 0.8),
        (2, 1, "call_failed", "Error", 0.0),
    ]
    assert collect_store_contents(
        Store.open(spark, interrupted_store.path)
    ) == collect_store_contents(expected_store)
    assert load(lines, load_key="july").run_id == 1


def test_resume_completes_interrupted_reenrichment(spark, load, enricher):
    store = load("Ann,first,\n").store
    with stop_at_commit(2):
        runs.reenrich_doubtful(store, enricher, threshold=1.0, now=REFERENCE_TIME)
    assert collect_sorted_tuples(
        runs.resume_stopped_runs(Store.open(spark, store.path), enricher),
        "member_id",
        "run_id",
    ) == [(1, 2)]
    run_rows = collect_sorted_tuples(
        Store.open(spark, store.path).runs, "run_id", "status", "records_processed"
    )
    assert run_rows == [(1, "completed", 1), (2, "completed", 1)]


def test_creates_no_tables_without_valid_rows_or_available_model(spark, load, tmp_path):
    report = load("Ann,N/A,\n")
    assert report.run_id is None
    assert [total for (total,) in collect_sorted_tuples(report.summary(), "total")] == [
        0,
        0,
        0,
        0,
    ]
    with pytest.raises(ModelUnavailable):
        load("Ann,first,\n", enricher=Enricher(KeywordModel(skills=())))
    assert Store.open(spark, str(tmp_path / "store"), missing_ok=True).folders == {}


def test_resume_completes_interrupted_runs_and_is_idempotent(spark, awkward_dir):
    before = create_working_copy(spark, awkward_dir)
    enricher = create_replay_enricher(spark, awkward_dir)
    resumed_df = runs.resume_stopped_runs(before, enricher, REFERENCE_TIME)
    after = Store.open(spark, before.path)

    stored_df = resumed_df.filter("outcome != 'unstorable'")
    new_personas_df = after.flagged_personas.join(
        before.personas, "persona_id", "left_anti"
    )
    assert (
        collect_sorted_tuples(new_personas_df, "member_id", "enrichment_version")
        == collect_sorted_tuples(stored_df, "member_id", "run_id")
        != []
    )
    assert after.log.count() == before.log.count() + resumed_df.count()
    resumed_runs_df = after.runs.join(
        before.runs.filter("status = 'in_progress'"), "run_id", "left_semi"
    )
    run_counts_df = resumed_runs_df.join(
        audits.count_personas_per_run(after.personas), "run_id"
    )
    assert (
        run_counts_df.filter(
            "status = 'completed' AND records_processed = persona_rows"
        ).count()
        == 3
    )
    assert (
        after.links.count()
        == after.links.select("member_id", "skill_id", "enrichment_version")
        .distinct()
        .count()
    )

    assert runs.resume_stopped_runs(after, enricher, REFERENCE_TIME).isEmpty()
    assert Store.open(spark, before.path) == after


def test_reenrichment_updates_only_members_in_review_queue(spark, awkward_dir):
    before = create_working_copy(spark, awkward_dir)
    comparison_df = runs.reenrich_doubtful(
        before, create_replay_enricher(spark, awkward_dir, "v2.0"), now=REFERENCE_TIME
    )
    after = Store.open(spark, before.path)

    unaffected_personas = [
        collect_sorted_tuples(
            store.personas.join(comparison_df, "member_id", "left_anti")
        )
        for store in (before, after)
    ]
    assert unaffected_personas[0] == unaffected_personas[1]
    current_df = current_personas(after).join(comparison_df, "member_id", "left_semi")
    assert collect_sorted_tuples(
        current_df, "member_id", "persona_type", "confidence_score"
    ) == collect_sorted_tuples(
        comparison_df, "member_id", "new_persona", "new_confidence"
    )
    assert collect_sorted_tuples(
        after.runs.subtract(before.runs), "run_id", "prompt_version", "status"
    ) == [
        (22, "v2.0", "completed"),
    ]


def test_submission_jobs_are_idempotent(spark, awkward_dir):
    records_df = load_submitted_records(spark, awkward_dir)
    enricher = create_replay_enricher(spark, awkward_dir)

    def run_all_jobs(store: Store) -> Store:
        store = submissions.load_members(store, records_df, REFERENCE_TIME)
        store = submissions.extend_dictionary(
            store, records_df, enricher, REFERENCE_TIME
        )
        store = submissions.record_upload_runs(
            store, records_df, enricher, REFERENCE_TIME
        )
        submissions.append_log(store, records_df, enricher, "july", REFERENCE_TIME)
        return Store.open(spark, store.path)

    after_first_run = run_all_jobs(create_working_copy(spark, awkward_dir))
    assert collect_store_contents(
        run_all_jobs(after_first_run)
    ) == collect_store_contents(after_first_run)


def test_skills_can_be_added_with_a_category(spark, awkward_dir):
    before = create_working_copy(spark, awkward_dir)
    skills_df = create_dataframe(
        spark,
        "skill_name string, category string",
        [(" Rust ", "code"), ("SQL", "code"), (" ", "code")],
    )
    assert collect_sorted_tuples(
        submissions.add_skills(before, skills_df, REFERENCE_TIME).skills.exceptAll(
            before.skills
        )
    ) == [(highest_ids(before).skill_id + 1, "rust", "code", REFERENCE_TIME)]


def test_purge_cascades_atomically_and_preserves_id_high_water_marks(
    spark, awkward_dir
):
    before = create_working_copy(spark, awkward_dir)
    purged_ids = {
        member_id
        for (member_id,) in collect_sorted_tuples(
            upkeep.purge_inactive(before, date(2030, 1, 1)), "member_id"
        )
    }
    after = Store.open(spark, before.path)

    assert after.version == before.version + 1
    for table in (
        tables.MEMBERS,
        tables.MEMBER_PERSONAS,
        tables.MEMBER_SKILLS,
        tables.PROCESSING_LOG,
    ):
        member_id_index = list(table.columns).index("member_id")
        assert collect_sorted_tuples(after.read(table)) == [
            row
            for row in collect_sorted_tuples(before.read(table))
            if row[member_id_index] not in purged_ids
        ]
    assert collect_sorted_tuples(
        after.members.select("last_active_date").distinct()
    ) == [(None,)]
    assert highest_ids(after) == highest_ids(before)
    assert upkeep.purge_inactive(after, date(2030, 1, 1)).isEmpty()


def test_compaction_rewrites_all_rows_to_new_files(spark, awkward_dir):
    before = create_working_copy(spark, awkward_dir)
    after = upkeep.compact(before)
    assert collect_store_contents(after) == collect_store_contents(before)
    assert not any(
        awkward_dir in file
        for table in tables.STORED_TABLES
        for file in after.read(table).inputFiles()
    )


def test_exports_preserve_null_fields_arrays_and_iso_dates(
    spark, awkward_dir, tmp_path
):
    exported_df = exports.export_profiles(
        spark, awkward_dir, str(tmp_path / "profiles")
    )
    profiles = read_json_lines(tmp_path / "profiles")
    assert {tuple(profile) for profile in profiles} == {tuple(exported_df.columns)}
    assert {None, "1969-12-31"} < {profile["last_active_date"] for profile in profiles}
    assert all(isinstance(profile["skills"], list) for profile in profiles)

    exports.refresh_dashboard(
        spark, awkward_dir, str(tmp_path / "dashboard"), REFERENCE_TIME
    )
    review_df = spark.read.parquet(str(tmp_path / "dashboard/review"))
    assert collect_sorted_tuples(review_df) == collect_sorted_tuples(
        search.review_queue(Store.open(spark, awkward_dir)), *review_df.columns
    )


def test_mentor_export_contains_full_ranking(spark, awkward_dir, tmp_path):
    ranked_df = exports.export_mentors(
        spark, awkward_dir, str(tmp_path / "mentors"), now=REFERENCE_TIME
    )
    mentors = read_json_lines(tmp_path / "mentors")
    assert [
        (mentor["position"], mentor["skills"]) for mentor in mentors
    ] == collect_sorted_tuples(ranked_df, "position", "skills")
    assert any(mentor["days_since_active"] is None for mentor in mentors)


def test_audit_writes_keys_of_violating_rows(spark, awkward_dir, tmp_path):
    store = Store.open(spark, awkward_dir)
    upkeep.audit_integrity(store, str(tmp_path / "violations"))
    violations_df = spark.read.parquet(str(tmp_path / "violations")).filter(
        "check_name = 'link_without_skill'"
    )
    orphaned_links_df = store.links.join(store.skills, "skill_id", "left_anti")
    assert (
        collect_sorted_tuples(violations_df, *LINK_KEY)
        == collect_sorted_tuples(orphaned_links_df, *LINK_KEY)
        != []
    )


def test_upload_runs_stay_in_progress_until_enrichment_completes(spark, awkward_dir):
    initial_store = create_working_copy(spark, awkward_dir)
    job_args = (
        load_submitted_records(spark, awkward_dir),
        create_replay_enricher(spark, awkward_dir),
        REFERENCE_TIME,
    )
    with stop_at_commit(2):
        submissions.record_upload_runs(initial_store, *job_args)
    interrupted_store = Store.open(spark, initial_store.path)
    store_copy = interrupted_store.copy_to(f"{interrupted_store.path}-resumed")
    runs.resume_stopped_runs(store_copy, *job_args[1:])
    assert (
        Store.open(spark, store_copy.path).runs.filter("status = 'in_progress'").count()
        == 4
    )
    restarted_store = submissions.record_upload_runs(interrupted_store, *job_args)
    for store, status in (
        (interrupted_store, "in_progress"),
        (restarted_store, "completed"),
    ):
        new_runs_df = store.runs.exceptAll(initial_store.runs)
        assert collect_sorted_tuples(new_runs_df, "run_id", "status") == [
            (run_id, status) for run_id in (22, 23, 24, 25)
        ]


def test_search_options(spark, awkward_dir):
    store = Store.open(spark, awkward_dir)
    all_mentors, first_ten = (
        search.members_by_persona(store, "Mentor Material", limit).collect()
        for limit in (-1, 10)
    )
    assert len(all_mentors) == search.find_mentors(store).count() > 10
    assert first_ten == all_mentors[:10]
    duplicate_skill_df, single_skill_df = (
        search.find_members_by_skills(store, names)
        for names in (["SQL", "sql"], ["sql"])
    )
    assert collect_sorted_tuples(duplicate_skill_df) == collect_sorted_tuples(
        single_skill_df
    )
    assert search.find_members_by_skills(store, ["sql", "no such skill"]).isEmpty()
    assert search.find_members_by_skills(store, []).isEmpty()


def test_command_line(spark, awkward_dir, tmp_path, capsys):
    def run_cli(*args: str) -> list[dict]:
        assert main(args) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    csv_path = tmp_path / "members.csv"
    store_path = str(tmp_path / "store")
    csv_path.write_text(
        HEADER + "ann,Happy to teach Python in Velmora,2025-06-30\nbob,Hello,\n"
    )

    assert run_cli("check", str(csv_path))[0]["status"] == "ok"
    assert run_cli("preflight", str(csv_path), "--keyword") == []
    assert run_cli("run", str(csv_path), store_path, "--keyword")[0]["total"] == 2
    mentors = run_cli(
        "mentors",
        store_path,
        "--location",
        "velmora",
        "--skills",
        "Python",
        "--recency-days",
        "7",
        "--now",
        "2025-07-01",
    )
    assert [
        (mentor["member_name"], mentor["days_since_active"]) for mentor in mentors
    ] == [("Ann", 1.0)]
    assert run_cli("persona", store_path, "Passive")[0]["last_active_date"] is None
    assert run_cli("skills", store_path, "python", "sql")[0]["matching_skills"] == 1
    assert (
        run_cli("low-confidence", store_path, "--output", str(tmp_path / "queue")) == []
    )
    assert [
        member["member_name"] for member in read_json_lines(tmp_path / "queue")
    ] == ["Bob"]
    assert run_cli("stats", store_path)[0]["top_skills"] == [
        {"name": "python", "count": 1}
    ]
    assert (
        run_cli("index-places", store_path)
        == []
        != run_cli("compact", store_path, "--buckets", "2")
    )
    assert [
        row["model_name"] for row in run_cli("look-up", store_path, "--names", " ANN")
    ] == ["keyword"]
    assert run_cli("ingest", str(csv_path), str(tmp_path / "load"), "--show")[0][
        "member_names"
    ] == ["Ann", "Bob"]
    assert run_cli("query", "total_members", store_path) == [{"total_members": 2}]
    assert (
        run_cli(
            "follow",
            f"{awkward_dir}/raw_profiles.parquet",
            store_path,
            "--job",
            "members",
        )
        == []
    )
    assert "Guest Account" in {
        member["member_name"] for member in run_cli("export", store_path)
    }
    raw_profiles_path = f"{awkward_dir}/raw_profiles.parquet"
    assert (
        run_cli(
            "run-uploads",
            raw_profiles_path,
            store_path,
            "--keyword",
            "--halt-at",
            "5",
            "10",
        )
        == []
    )
    assert main(["stats", str(tmp_path / "absent")]) == 1
