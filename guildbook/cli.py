"""The command line: one subcommand per job or search."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from guildbook import vocabulary
from guildbook.functions.encodings import ENCODINGS
from guildbook.jobs import (
    change_feed,
    erasure,
    exports,
    ingest,
    recovery,
    repairs,
    replica,
    runs,
    upkeep,
    upload_runs,
)
from guildbook.models import (
    DEFAULT_PROMPT,
    CallPolicy,
    KeywordModel,
    ModelUnavailable,
    ReplayModel,
    hosted_model,
)
from guildbook.models.base import LIVE_BATCH_SIZE, CircuitBreaker
from guildbook.models.prompt import prompt_from_file
from guildbook.operators import csv_records, profiles, search, statistics
from guildbook.operators.cleaning import clean_profiles
from guildbook.operators.enrichment import Enricher
from guildbook.operators.lookups import look_up_members
from guildbook.plans import get_builtin_queries
from guildbook.session import build_session
from guildbook.sources import filesystem, tables
from guildbook.sources.json_files import to_json_lines, write_json
from guildbook.sources.scratch import temporary_scratch
from guildbook.sources.store import Store
from guildbook.sources.uploads import read_uploads
from guildbook.streaming import intake, monitors
from guildbook.streaming.sink import run_available_now, read_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_STREAMS = {
    "uploads": (tables.CSV_UPLOADS, intake.ingest_uploads),
    "members": (tables.RAW_PROFILES, intake.upsert_members),
    "error-rates": (tables.PROCESSING_LOG, monitors.error_rates),
    "enrichment-lag": (tables.PROCESSING_LOG, monitors.enrichment_lag),
    "review-queue": (tables.MEMBER_PERSONAS, monitors.review_queue),
    "rate-limit-bursts": (tables.MODEL_REPLIES, monitors.rate_limit_bursts),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Its result goes to ``--output`` as a JSON folder, or else is printed as JSON lines."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("guildbook").setLevel(logging.INFO)
    spark = build_session()
    try:
        with temporary_scratch(spark):
            result = args.command(spark, args)
            if result is not None:
                _output_result(result, args.output)
    except (FileNotFoundError, ModelUnavailable) as error:
        print(f"guildbook: {error}", file=sys.stderr)
        return 1
    return 0


def _output_result(result: DataFrame, output: str | None) -> None:
    if output:
        write_json(result, output)
    else:
        for (line,) in to_json_lines(result).toLocalIterator():
            print(line)


def _build_enricher(spark: SparkSession, args: Namespace) -> Enricher:
    if args.replay:
        model = ReplayModel(
            spark.read.schema(tables.MODEL_REPLIES.schema).parquet(args.replay)
        )
    else:
        model = hosted_model(*args.hosted) if args.hosted else KeywordModel()
    prompt = prompt_from_file(spark, args.prompt) if args.prompt else DEFAULT_PROMPT
    policy = CallPolicy(
        attempts=args.attempts,
        pause=args.pause,
        workers=args.workers,
        wave_size=LIVE_BATCH_SIZE if args.hosted else None,
        calls_in_flight=args.in_flight,
        calls_per_second=args.rate,
        breaker=(
            CircuitBreaker(failures=args.halt_at[0], window=args.halt_at[1])
            if args.halt_at
            else None
        ),
    )
    return Enricher(model, prompt, policy)


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check CSV files for the required columns without loading them."""
    return csv_records.check_columns(
        csv_records.split_files(read_uploads(spark, args.input, encoding=args.encoding))
    )


def _preflight(spark: SparkSession, args: Namespace) -> DataFrame:
    """Make sure that the prompt loads and the model answers, and list the files that a run would stumble on."""
    _build_enricher(spark, args).model.check()
    return _check(spark, args).filter("status != 'ok'")


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean CSV files into a folder of records and rejects, and list the files that could not be read."""
    if args.show:
        return ingest.ingest_and_show(
            spark, args.input, args.folder, args.now, args.encoding
        )
    return ingest.ingest_csv(
        spark, args.input, args.folder, args.now, encoding=args.encoding
    ).unreadable


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV files into the store, enrich every bio, and show the run's summary."""
    options = {"now": args.now, "load_key": args.load_key, "encoding": args.encoding}
    return runs.enrich_uploads(
        spark, args.input, args.store, _build_enricher(spark, args), **options
    ).summary()


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Load the new files of an archive of uploads with one run per day, and add what each changes to the feed."""
    change_feed.load_daily_uploads(
        spark, args.input, args.store, _build_enricher(spark, args), args.now
    )


def _changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the feed of what the daily runs have changed."""
    return change_feed.read_feed(Store.open(spark, args.store), args.since).orderBy(
        "run_id", "member_id"
    )


def _replicate(spark: SparkSession, args: Namespace) -> None:
    """Bring a downstream copy of the profiles up to date from the feed."""
    copy = replica.sync_replica(Store.open(spark, args.store), args.copy)
    if args.compact:
        upkeep.compact(copy, [replica.PROFILE_COPIES])


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare a downstream copy with the store, correct it, and list the members about whom it was wrong."""
    return replica.reconcile(Store.open(spark, args.store), args.copy, args.dry_run)


def _run_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Enrich a Parquet table of submitted profiles with one run per upload, and list the runs that are left open."""
    filesystem.require_exists(spark, args.input)
    store = Store.open(spark, args.store, missing_ok=True)
    enricher = _build_enricher(spark, args)
    submitted = spark.read.schema(tables.RAW_PROFILES.schema).parquet(
        filesystem.escape_glob(args.input)
    )
    store = upload_runs.open_runs(
        store, clean_profiles(submitted, args.now), enricher, args.now
    )
    left_open = upload_runs.finish_runs(store, enricher, args.now).read(
        upload_runs.QUEUED_RECORDS
    )
    return left_open.groupBy("run_id", "upload_id").count()


def _resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Finish the runs that stopped midway or were halted by an outage."""
    enricher = _build_enricher(spark, args)
    store = upload_runs.finish_runs(Store.open(spark, args.store), enricher, args.now)
    return runs.resume_stopped_runs(store, enricher, args.now)


def _reenrich(spark: SparkSession, args: Namespace) -> DataFrame:
    """Send the doubtful classifications through the model again."""
    return runs.reenrich_doubtful(
        Store.open(spark, args.store),
        _build_enricher(spark, args),
        args.threshold,
        args.now,
    )


def _mentors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank mentors by confidence, recent activity and breadth of skills."""
    store = Store.open(spark, args.store)
    return search.find_mentors(
        store,
        args.location,
        args.min_confidence,
        args.recency_days,
        args.skills,
        args.now,
    )


def _leaderboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the dashboard's mentor ranking."""
    store = Store.open(spark, args.store)
    return search.mentor_leaderboard(
        store, args.min_confidence, args.recency_days, args.terms, args.now
    )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's ranking and review tables to a folder."""
    exports.refresh_dashboard(spark, args.store, args.folder, args.now)


def _persona(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the most confidently classified members of a persona."""
    return search.members_by_persona(
        Store.open(spark, args.store), args.persona, args.limit
    )


def _skills(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the members who have any, or all, of some skills."""
    return search.find_members_by_skills(
        Store.open(spark, args.store), args.names, args.match_all
    )


def _look_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show every classification of the members with some names or last active in a range of days."""
    return look_up_members(
        spark, args.store, args.names, args.since, args.until
    ).orderBy("member_name", "seq")


def _low_confidence(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the doubtful classifications, least confident first."""
    return search.review_queue(Store.open(spark, args.store), args.threshold)


def _stats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the store's headline figures."""
    return statistics.compute_store_statistics(Store.open(spark, args.store))


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """List every member with current persona and skills."""
    return profiles.full_profiles(Store.open(spark, args.store))


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count dangling ids and wrong flags, and write their keys to a folder."""
    return upkeep.audit_integrity(Store.open(spark, args.store), args.folder)


def _purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete the members last active before a day, with all their rows."""
    return upkeep.purge_inactive(Store.open(spark, args.store), args.before)


def _erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove named people from every table, the quarantines, the feed and the place index, and count what went."""
    return erasure.erase_members(Store.open(spark, args.store), args.names, args.now)


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set aside rows with dangling ids, and correct wrong current flags."""
    return repairs.repair_store(Store.open(spark, args.store), args.now)


def _restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Put back the rows that a repair set aside, once their member, skill or run has been loaded."""
    return recovery.restore_quarantined_rows(spark, args.store, args.quarantine)


def _reattach(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give rows that lie under a wrong member id to the member whom the audit log names."""
    return recovery.reattach_misfiled_rows(Store.open(spark, args.store))


def _merge_members(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fold people who are stored under several spellings into one member, and list those."""
    return repairs.merge_duplicate_members(Store.open(spark, args.store)).filter(
        "size(merged_ids) > 0"
    )


def _merge_skills(spark: SparkSession, args: Namespace) -> None:
    """Fold misspelt skills into their most used spelling."""
    repairs.consolidate_skills(
        Store.open(spark, args.store), tables.MODEL_REPLIES.empty(spark)
    )


def _roll_back(spark: SparkSession, args: Namespace) -> DataFrame:
    """Undo all runs of a prompt version."""
    return repairs.roll_back_runs(spark, args.store, args.prompt_version)


def _backfill_dates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the activity dates that earlier loads could not, by further formats."""
    return repairs.backfill_activity_dates(spark, args.store, args.formats)


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fold in the changed rows, and rewrite each table sorted and, where it helps joins, in buckets."""
    store = Store.open(spark, args.store)
    of_streams = (
        [intake.LAST_RECORDS] if intake.LAST_RECORDS.name in store.folders else []
    )
    return statistics.count_table_rows(
        upkeep.compact(store, [*tables.STORED_TABLES, *of_streams], args.buckets)
    )


def _index_places(spark: SparkSession, args: Namespace) -> None:
    """Index the trigrams of all bios and names, for searches by place."""
    upkeep.index_places(Store.open(spark, args.store))


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Keep tables of the store up to date from a folder in which Parquet files arrive."""
    table, job = _STREAMS[args.job]
    _run_stream(job(read_stream(spark, table, args.input), args.store), args)


def _follow_and_enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich submitted profiles into a store of their own as their Parquet files arrive."""
    arriving = read_stream(spark, tables.RAW_PROFILES, args.input)
    _run_stream(
        intake.enrich_profiles(
            arriving, args.store, _build_enricher(spark, args), args.now
        ),
        args,
    )


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a store or a folder of tables."""
    return get_builtin_queries()[args.name](spark, args.tables)


def _queries(_spark: SparkSession, _args: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in get_builtin_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="guildbook", description="Clean, enrich and search member profiles."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(run: Command, *positionals: str) -> ArgumentParser:
        sub = subparsers.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        sub.set_defaults(command=run)
        for name in positionals:
            sub.add_argument(name)
        sub.add_argument(
            "--output", help="new folder for the result as JSON; printed if not given"
        )
        sub.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="the instant to take as the present",
        )
        return sub

    def with_model(sub: ArgumentParser) -> ArgumentParser:
        model = sub.add_mutually_exclusive_group(required=True)
        model.add_argument(
            "--hosted",
            nargs=2,
            metavar=("URL", "NAME"),
            help="a chat-completions endpoint",
        )
        model.add_argument(
            "--replay", metavar="PATH", help="a Parquet table of recorded calls"
        )
        model.add_argument(
            "--keyword", action="store_true", help="the offline keyword model"
        )
        sub.add_argument("--prompt", metavar="PATH", help="a JSON prompt file")
        sub.add_argument(
            "--attempts",
            type=int,
            default=CallPolicy.attempts,
            help="most calls per bio",
        )
        sub.add_argument("--workers", type=int, help="tasks that make calls")
        sub.add_argument(
            "--in-flight",
            type=int,
            default=1,
            help="most calls under way in each worker",
        )
        sub.add_argument(
            "--rate", type=float, help="most calls per second, of all workers together"
        )
        sub.add_argument(
            "--halt-at",
            nargs=2,
            type=int,
            metavar=("FAILED", "OF"),
            help="halt a run in an outage",
        )
        sub.add_argument(
            "--pause",
            type=float,
            default=CallPolicy.pause,
            help="seconds between a worker's calls",
        )
        return sub

    def with_mentor_filters(
        sub: ArgumentParser, min_confidence: float
    ) -> ArgumentParser:
        sub.add_argument(
            "--min-confidence", type=float, default=min_confidence, help="from 0 to 1"
        )
        sub.add_argument("--recency-days", type=int, help="longest inactivity")
        return sub

    def with_encoding(sub: ArgumentParser) -> ArgumentParser:
        sub.add_argument(
            "--encoding",
            choices=ENCODINGS,
            help="of the files without a byte order mark",
        )
        return sub

    with_encoding(command(_check, "input"))
    with_model(with_encoding(command(_preflight, "input")))
    cleaning = with_encoding(command(_ingest, "input", "folder"))
    cleaning.add_argument(
        "--show",
        action="store_true",
        help="list every file, with its text as it was decoded",
    )
    load = with_model(with_encoding(command(_run, "input", "store")))
    load.add_argument("--load-key", help="skip the load if a run used this key")
    with_model(command(_run_daily, "input", "store"))
    command(_changes, "store").add_argument(
        "--since", type=date.fromisoformat, default=date.min, help="first day"
    )
    command(_replicate, "store", "copy").add_argument(
        "--compact", action="store_true", help="then fold the changes in"
    )
    command(_reconcile, "store", "copy").add_argument(
        "--dry-run", action="store_true", help="only list them"
    )
    with_model(command(_run_uploads, "input", "store"))
    with_model(command(_resume, "store"))
    for doubtful in (
        with_model(command(_reenrich, "store")),
        command(_low_confidence, "store"),
    ):
        doubtful.add_argument(
            "--threshold", type=float, default=vocabulary.REVIEW_THRESHOLD
        )
    mentors = with_mentor_filters(command(_mentors, "store"), 0.0)
    mentors.add_argument("--location", help="text to find in the bio or name")
    mentors.add_argument(
        "--skills", nargs="+", help="whole skill names, all of which are needed"
    )
    leaderboard = with_mentor_filters(
        command(_leaderboard, "store"), search.DASHBOARD_MIN_CONFIDENCE
    )
    leaderboard.add_argument("--terms", help="comma-separated parts of skill names")
    command(_dashboard, "store", "folder")
    command(_persona, "store", "persona").add_argument(
        "--limit", type=int, default=10, help="negative for all"
    )
    skills = command(_skills, "store")
    skills.add_argument("names", nargs="+")
    skills.add_argument("--match-all", action="store_true")
    look_up = command(_look_up, "store")
    look_up.add_argument("--names", nargs="+", help="as typed, in any case")
    look_up.add_argument(
        "--since", type=date.fromisoformat, help="first day of last activity"
    )
    look_up.add_argument(
        "--until", type=date.fromisoformat, help="last day of last activity"
    )
    command(_stats, "store")
    command(_export, "store")
    command(_audit, "store", "folder")
    command(_purge, "store").add_argument(
        "--before", type=date.fromisoformat, required=True
    )
    command(_erase, "store").add_argument(
        "names", nargs="+", help="as typed, in any case"
    )
    command(_repair, "store")
    command(_restore, "store").add_argument(
        "--quarantine", metavar="PATH", help="if it is not in the store itself"
    )
    command(_reattach, "store")
    command(_merge_members, "store")
    command(_merge_skills, "store")
    command(_roll_back, "store", "prompt_version")
    command(_backfill_dates, "store").add_argument(
        "formats", nargs="+", help="such as %%m/%%d/%%Y, tried in order"
    )
    command(_compact, "store").add_argument(
        "--buckets", type=int, help="by default from the size of the tables"
    )
    command(_index_places, "store")
    follow = command(_follow, "input", "store")
    follow.add_argument("--job", choices=_STREAMS, required=True)
    for stream in (follow, with_model(command(_follow_and_enrich, "input", "store"))):
        stream.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '10 minutes'; without it, catch up and stop",
        )
    query = command(_query)
    query.add_argument("name", choices=get_builtin_queries(), metavar="name")
    query.add_argument("tables")
    command(_queries)
    return parser
