"""Rerunning a job in the same output directory with new input or settings matches a fresh run."""

import json
from datetime import date
from functools import partial

import pytest

from forgepulse import cli
from forgepulse.plans import features, ingest, streams, walks
from forgepulse.runtime import run_in_parallel
from forgepulse.settings import API_PREFIX
from tests.slow_crawl import SlowCrawl
from tests.support import (
    assert_same_rows,
    parse_utc,
    write_landing_tables,
    get_single_row,
)

# Raw JSON that would not survive a parse/serialize round trip unchanged.
PAYLOAD = '{"z": 1e400, "a":  ' + "1234567890" * 5 + ', "action": "\\u006fpened"}'

EXPORTS = {
    "walk_export": ("walk/*/rows", "csv"),
    "walk_error_log": ("errors", "csv"),
    "pruned_path_export": ("walk/*/pruned", "csv"),
    "custom_walk": ("rows", "csv"),
    "refetch_queue": ("queue", "parquet"),
    "ingest_repos": ("rows", "parquet"),
    "ingest_tags": ("rows", "parquet"),
    "ingest_events": ("rows", "parquet"),
}


def response(path, body, **extra_fields):
    text = body if isinstance(body, str) else json.dumps(body)
    return {
        "url": API_PREFIX + path,
        "body": text,
        "fetched_at": parse_utc("2026-03-01"),
        **extra_fields,
    }


def write_synthetic_crawl(data_dir, repo_ids):
    """Write a crawl where repos share one events page and have two tags each (one after refetch)."""
    tables = {"repo_names": [], "api_refetches": [], "api_responses": [], "repos": []}
    for repo_id in repo_ids:
        links = {
            f"{endpoint}_url": f"{API_PREFIX}{repo_id}/{endpoint}"
            for endpoint in ("tags", "languages")
        }
        root = {"events_url": f"{API_PREFIX}events", **links}
        tables["repo_names"].append(
            {"repo_id": repo_id, "full_name": f"made/{repo_id}"}
        )
        tables["repos"].append({"repo_id": repo_id - 1, "full_name": "made/up"})
        tables["api_responses"] += [
            response(f"repos/made/{repo_id}", root),
            response(f"{repo_id}/tags", [{"name": "a"}, {"name": "b"}]),
            response(f"users/{repo_id}", {"name": "made-up"}),
        ]
        tables["api_refetches"] += [
            response(f"{repo_id}/tags", [{"name": "a"}], fetch_id=repo_id),
            response(
                f"users/{repo_id + 1}", {}, fetch_id=100 + repo_id, status_code=500
            ),
        ]
    if 1 in repo_ids:
        tables["api_responses"].append(
            response("events", f'[{{"id": "1", "payload": {PAYLOAD}}}]')
        )
    return write_landing_tables(data_dir, **tables)


def test_direct_read_returns_only_latest_run(spark, tmp_path):
    large_dir = write_synthetic_crawl(tmp_path / "large", [1, 2])
    small_dir = write_synthetic_crawl(tmp_path / "small", [1])

    def run_twice(job):
        table, file_format = EXPORTS[job]
        output_dir = f"{tmp_path}/{job}"
        counts = [
            cli.discover_jobs()[job](spark, data_dir, output_dir).count()
            for data_dir in (large_dir, small_dir)
        ]
        exported_df = spark.read.load(f"{output_dir}/{table}", file_format, header=True)
        assert counts[0] > counts[1] == exported_df.count() > 0, job

    run_in_parallel(spark, [partial(run_twice, job) for job in EXPORTS])
    assert (
        get_single_row(spark.read.parquet(f"{tmp_path}/ingest_events/rows"))["payload"]
        == PAYLOAD
    )


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    for num_repos, dates in [
        (2, [january, february]),
        (1, [february]),
        (0, [date(2026, 3, 1)]),
    ]:
        repos = [{"repo_id": repo_id} for repo_id in range(num_repos)]
        data_dir = write_landing_tables(
            tmp_path / str(num_repos), repos=repos, repo_events=[], repo_deployments=[]
        )
        features.feature_backfill(spark, data_dir, f"{tmp_path}/out", dates)
    snapshot_counts = (
        spark.read.parquet(f"{tmp_path}/out/snapshots").groupBy("as_of").count()
    )
    assert dict(snapshot_counts.collect()) == {january: 2, february: 1}


def test_merges_include_late_arriving_repo_names_and_initial_responses(spark, tmp_path):
    def run_twice(job):
        for repo_ids in ([1], [2, 3]):
            data_dir = write_synthetic_crawl(tmp_path / job.__name__, repo_ids)
            result = job(spark, data_dir, f"{data_dir}/out")
            assert_same_rows(result, getattr(SlowCrawl(data_dir), job.__name__)())

    merge_jobs = (ingest.response_upsert, ingest.repo_upsert, ingest.event_page_merge)
    run_in_parallel(spark, [partial(run_twice, job) for job in merge_jobs])


def test_saved_walk_is_not_reused_with_different_settings(spark, tmp_path):
    data_dir = write_synthetic_crawl(tmp_path, [1, 2])
    output_dir = f"{tmp_path}/out"
    walks.walk_export(spark, data_dir, output_dir, max_depth=0)
    with pytest.raises(ValueError, match="another depth"):
        walks.walk_refresh(spark, data_dir, output_dir)

    options = f"--data-dir {write_synthetic_crawl(tmp_path / 'fewer', [1])} --output-dir {output_dir}"
    options += " --allowed-keys tags_url --pruned-paths tags_url tags_url.__api__[0]"
    cli.run(spark, cli.build_parser().parse_args(["collection_run", *options.split()]))
    pruned_df = spark.read.csv(f"{output_dir}/walk/*/pruned", header=True)
    retained_df = pruned_df.select("repo_id", "row_index", "key")
    assert sorted(retained_df.collect()) == [
        ("1", "1", "__api_fetch__"),
        ("1", "3", "[1]"),
    ]


def test_recency_uses_as_of_date_of_latest_run(spark, tmp_path):
    deployment = {
        "deployment_id": 1,
        "repo_id": 1,
        "created_at": parse_utc("2026-01-01"),
    }
    data_dir = write_landing_tables(tmp_path, repo_deployments=[deployment])
    for as_of, expected_days in [("2026-01-03", 2), ("2026-01-11", 10)]:
        result = streams.stream_deployment_features(
            spark, data_dir, f"{tmp_path}/out", parse_utc(as_of)
        )
        assert get_single_row(result)["deployment_recency_days"] == expected_days


def test_refetch_propagates_to_feature_table_through_saved_stages(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    for repo_ids, changed_ids in [([1], [1]), ([2], [1, 2])]:
        data_dir = write_synthetic_crawl(tmp_path, repo_ids)
        changes = features.feature_refresh(spark, data_dir, output_dir)
        assert sorted(changes.collect()) == [
            (repo_id, "num_tags", 2, 1) for repo_id in changed_ids
        ]
    assert spark.read.parquet(f"{output_dir}/archive/repo_tags").count() == 2
    initial_df = spark.read.parquet(f"{output_dir}/first_features")
    assert_same_rows(initial_df, features.crawl_feature_table(spark, data_dir))


def test_incremental_refresh_matches_full_rebuild(spark, tricky_dir, tmp_path):
    assert not features.feature_refresh(spark, tricky_dir, str(tmp_path)).isEmpty()
    rebuilt_df = features.crawl_feature_table(spark, f"{tmp_path}/crawl")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/features"), rebuilt_df)
