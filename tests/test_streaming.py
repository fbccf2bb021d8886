"""Streaming jobs give the same result regardless of input order, batching or restarts."""

import os
from random import Random

import pytest

from forgepulse.cli import discover_jobs
from forgepulse.plans import sql
from forgepulse.sources.files import WRITE_OPTIONS
from forgepulse.sources.landing import LandingZone
from forgepulse.streaming import activity, fetches
from tests.slow_crawl import SlowCrawl, outcome
from tests.support import (
    assert_same_rows,
    parse_utc,
    write_landing_tables,
    load,
    get_single_row,
    run_reference_sql,
    stopped_after_commit,
    stopped_before_commit,
)

STREAM_TABLES = ("repo_events", "repo_deployments", "api_refetches")
APPEND_MODE_JOBS = (
    "stream_event_ingest",
    "stream_flatten_responses",
    "stream_push_to_deploy",
)


def remove_last_log_entry(log_dirs):
    """Delete each Spark metadata log's last entry to simulate a crash just before it was written."""
    for log_dir in log_dirs:
        last_batch_id = max(int(entry.name) for entry in log_dir.glob("[0-9]*"))
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (log_dir / filename).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name.startswith("stream_")]
)
def test_stream_resumes_without_losing_or_duplicating_rows(
    spark, tricky_dir, tmp_path, name
):
    tables = {table: load(tricky_dir, table) for table in STREAM_TABLES}
    for rows in tables.values():
        Random(1).shuffle(rows)
    data_dir = write_landing_tables(tmp_path, repo_names=load(tricky_dir, "repo_names"))

    def run_batch(batch_index):
        write_landing_tables(
            tmp_path, **{table: rows[batch_index::3] for table, rows in tables.items()}
        )
        return discover_jobs()[name](spark, data_dir, f"{tmp_path}/out")

    if name in APPEND_MODE_JOBS:
        run_batch(0)
        remove_last_log_entry(tmp_path.glob("out/_checkpoints/*/commits"))
        run_batch(1)
        remove_last_log_entry(tmp_path.glob("out/_checkpoints/*/commits"))
        remove_last_log_entry(tmp_path.glob("out/*/_spark_metadata"))
    else:
        with stopped_after_commit(1):
            run_batch(0)
        # The first commit of this run is a replay of the first batch.
        with stopped_before_commit(2):
            run_batch(1)
    result = run_batch(2)

    if name in sql.names():
        assert_same_rows(result, run_reference_sql(name, tricky_dir).to_pylist())
    else:
        assert_same_rows(result, getattr(SlowCrawl(tricky_dir), name)())


def test_running_stream_picks_up_new_files(spark, tmp_path):
    events = LandingZone(spark, write_landing_tables(tmp_path, repo_events=[])).stream(
        "repo_events"
    )
    features = activity.event_features(events, f"{tmp_path}/out")
    (query,) = features.start(every="1 second")
    try:
        for expected_count, event_type in enumerate([None, "PushEvent", None], start=1):
            write_landing_tables(
                tmp_path, repo_events=[{"repo_id": 2**62 + 1, "type": event_type}]
            )
            query.processAllAvailable()
            assert (
                get_single_row(features.read("features"))["num_events"]
                == expected_count
            )
    finally:
        query.stop()
    saved_row = get_single_row(spark.read.parquet(f"{tmp_path}/out/features"))
    assert (saved_row["repo_id"], saved_row["num_unique_event_types"]) == (2**62 + 1, 1)


def test_ingests_new_file_with_old_modification_time(spark, tmp_path):
    event = {
        "repo_id": 1,
        "type": "PushEvent",
        "payload": "{}",
        "created_at": parse_utc("2026-01-01"),
    }
    data_dir = write_landing_tables(tmp_path, repo_events=[{"event_id": "1", **event}])
    discover_jobs()["stream_event_ingest"](spark, data_dir, f"{tmp_path}/out")

    write_landing_tables(tmp_path, repo_events=[{"event_id": "2", **event}])
    os.utime(tmp_path / "repo_events.parquet/part-1.parquet", (10**9, 10**9))
    assert (
        discover_jobs()["stream_event_ingest"](
            spark, data_dir, f"{tmp_path}/out"
        ).count()
        == 2
    )
    assert {partition.name for partition in tmp_path.glob("out/events/*=*")} == {
        "event_date=2026-01-01"
    }


def test_salted_join_matches_each_hot_key_pair_once_and_rejects_salt_count_change(
    spark, tmp_path
):
    pushed_at = parse_utc("2026-01-01T23:00:00")
    deployed_at = parse_utc("2026-01-02T01:00:00")
    push = {
        "repo_id": 1,
        "type": "PushEvent",
        "payload": '{"head":"abc"}',
        "created_at": pushed_at,
    }
    deployment = {"repo_id": 1, "sha": "abc", "created_at": deployed_at}
    data_dir = write_landing_tables(
        tmp_path,
        repo_events=[{"event_id": str(event_id), **push} for event_id in range(20)] * 2,
        repo_deployments=[
            {"deployment_id": deployment_id, **deployment}
            for deployment_id in range(15)
        ]
        * 2,
    )
    streams = [
        LandingZone(spark, data_dir).stream(table) for table in STREAM_TABLES[:2]
    ]
    job = activity.push_to_deploy(*streams, f"{tmp_path}/out", num_salts=4).drain()
    expected = [
        (deployment_id, str(event_id), 1, 7200)
        for deployment_id in range(15)
        for event_id in range(20)
    ]
    assert sorted(job.read("matches").collect()) == sorted(expected)

    with pytest.raises(ValueError, match="4 salts"):
        activity.push_to_deploy(*streams, f"{tmp_path}/out", num_salts=2).drain()


def test_jsonl_stream_matches_parquet(spark, tricky_dir, tmp_path):
    refetches = LandingZone(spark, tricky_dir).read("api_refetches")
    refetches.write.json(f"{tmp_path}/api_refetches.jsonl", **WRITE_OPTIONS["json"])
    result = discover_jobs()["stream_fetch_failures"](spark, str(tmp_path))
    assert_same_rows(result, SlowCrawl(tricky_dir).stream_fetch_failures())


def test_each_failed_fetch_is_logged_once(spark, tricky_dir):
    stream = LandingZone(spark, tricky_dir).stream("api_refetches")
    errors = fetches.flatten_responses(stream, 1, None).drain().read("errors")
    results = {
        (row["fetch_id"], outcome(row)) for row in load(tricky_dir, "api_refetches")
    }
    expected = sorted(result for result in results if result[1] != "success")
    assert sorted(errors.select("fetch_id", "outcome").collect()) == expected
