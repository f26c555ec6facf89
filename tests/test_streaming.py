"""Test that streaming results match batch results with out-of-order rows, multiple micro-batches and restarts."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from guildbook.operators import audits
from guildbook.plans import streams, streams_sql
from guildbook.plans.setting import create_replay_enricher, create_working_copy
from guildbook.sources import tables
from guildbook.sources.store import Store
from guildbook.streaming import intake, monitors
from guildbook.streaming.sink import run_available_now, read_stream
from tests.support import (
    assert_same_rows,
    run_sql,
    stop_at_commit,
    collect_sorted_tuples,
)


def deliver_roughly(
    tmp_path, versions: list[Store], spark, data_dir, source, job, store_path=None
) -> Store:
    """Stream shuffled source rows to a job in three batches, interrupting just after one commit and before another."""
    store_path = store_path or str(tmp_path / "store")
    source_table = pq.read_table(source.path_in(data_dir))
    shuffled_indices = random.Random(8).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_batches(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            pq.write_table(
                source_table.take(shuffled_indices[batch_id::3]),
                input_dir / f"{batch_id}.parquet",
            )
        run_available_now(
            job(
                read_stream(spark, source, str(input_dir), files_per_batch=1),
                store_path,
            )
        )

    with stop_at_commit(1, published=True):
        run_batches(0)
    versions.append(Store.open(spark, store_path))
    with stop_at_commit(1):
        run_batches(1)
    run_batches(2)
    versions.append(Store.open(spark, store_path))
    return versions[-1]


@pytest.mark.parametrize(
    "name", [name for name in vars(streams) if name.startswith("stream_")]
)
def test_stream_matches_batch_regardless_of_order_batching_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    versions = []
    monkeypatch.setattr(
        streams, "_caught_up", partial(deliver_roughly, tmp_path, versions)
    )
    actual = getattr(streams, name)(spark, awkward_dir).toArrow()
    expected = run_sql(getattr(streams_sql, name.upper()), awkward_dir)

    if name == "stream_upsert_members":
        initial_ids, first_batch_ids, final_ids = (
            dict(collect_sorted_tuples(store.members, "member_name", "member_id"))
            for store in (Store.open(spark, awkward_dir), *versions)
        )
        assert initial_ids.items() < first_batch_ids.items() <= final_ids.items()
        assert len(set(final_ids.values())) == len(final_ids)
        assert min(
            final_ids[name] for name in final_ids.keys() - initial_ids.keys()
        ) > max(initial_ids.values())
        actual = actual.drop_columns("member_id")
        expected = expected.drop_columns("member_id")
    if name == "stream_enrichment":
        assert collect_sorted_tuples(versions[-1].runs, "run_id", "status") == [
            (1, "completed"),
            (2, "completed"),
            (3, "completed"),
        ]
        assert audits.find_integrity_violations(versions[-1]).isEmpty()
        rejected_count = versions[-1].read(intake.REJECTED_PROFILES).count()
        assert (
            rejected_count + versions[-1].log.count() // 2
            == tables.RAW_PROFILES.read(spark, awkward_dir).count()
        )
    assert_same_rows(actual, expected)


def test_stream_rejects_store_with_missing_checkpoint(spark, awkward_dir, tmp_path):
    log_stream = read_stream(
        spark, tables.PROCESSING_LOG, tables.PROCESSING_LOG.path_in(awkward_dir)
    )
    run_available_now(monitors.error_rates(log_stream, str(tmp_path / "store")))
    store_copy = Store.open(spark, str(tmp_path / "store")).copy_to(
        str(tmp_path / "copy")
    )
    with pytest.raises(Exception, match="not the checkpoint"):
        run_available_now(monitors.error_rates(log_stream, store_copy.path))


def test_enrichment_stream_rejects_store_it_did_not_write(spark, awkward_dir):
    profile_stream = read_stream(
        spark, tables.RAW_PROFILES, tables.RAW_PROFILES.path_in(awkward_dir)
    )
    with pytest.raises(ValueError, match="did not write"):
        intake.enrich_profiles(
            profile_stream,
            create_working_copy(spark, awkward_dir).path,
            create_replay_enricher(spark, awkward_dir),
        )
