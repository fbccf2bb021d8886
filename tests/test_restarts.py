"""Tests for batch jobs that are interrupted, rerun or given their input incrementally."""

from itertools import chain
from random import Random

import pyarrow.parquet as pq
import pytest

from forgepulse.crawl import collection
from forgepulse.crawl.collection import Collection
from forgepulse.operators import lookup
from forgepulse.plans import ingest, walks
from forgepulse.sources import buckets
from tests.slow_crawl import SlowCrawl, strip_container_previews
from tests.support import (
    assert_same_rows,
    write_landing_tables,
    load,
    collect_rows,
    stopped_at_rename,
    stopped_before_commit,
)


def repos_by_file(output_dir):
    """Map each partition's visits files to their repo IDs. File names change on rewrite."""
    paths = output_dir.glob("walk/*/visits/*.parquet")
    return {
        path: set(pq.ParquetFile(path).read()["repo_id"].to_pylist()) for path in paths
    }


def test_interrupted_collection_resumes_without_recomputing_saved_work(
    spark, tricky_dir, tmp_path
):
    output_dir = str(tmp_path)
    reference = SlowCrawl(tricky_dir)
    # The settings, the lookup and the first batch are saved before the interruption.
    with stopped_at_rename(f"{output_dir}*/_switch", 4):
        walks.collection_run(spark, tricky_dir, output_dir)
    first_batch = repos_by_file(tmp_path)

    # Responses looked up before the interruption are not read again.
    repo_names = load(tricky_dir, "repo_names")
    names_only_dir = write_landing_tables(
        tmp_path / "again", repo_names=repo_names, api_responses=[]
    )
    for _ in range(2):
        assert_same_rows(
            walks.collection_run(spark, names_only_dir, output_dir),
            reference.collection_run(),
        )
    assert set() < first_batch.keys() < repos_by_file(tmp_path).keys()
    saved = Collection(spark, output_dir)
    assert_same_rows(strip_container_previews(saved.rows()), reference.walk_export())
    assert_same_rows(
        strip_container_previews(saved.pruned()), reference.pruned_path_export()
    )
    assert_same_rows(saved.errors(), reference.walk_error_log())
    assert (
        spark.read.csv(f"{output_dir}/walk/*/pruned", header=True).columns[0]
        == "row_index"
    )

    walks.walk_refresh(spark, tricky_dir, output_dir)
    assert_same_rows(
        strip_container_previews(saved.pruned()),
        reference.refreshed.pruned_path_export(),
    )


def test_refresh_atomically_replaces_only_affected_repos(
    spark, tricky_dir, tmp_path, monkeypatch
):
    crawl_tables = {
        name: load(tricky_dir, name) for name in ("repo_names", "api_responses")
    }
    refetches = [
        row for row in load(tricky_dir, "api_refetches") if "/events/" in row["url"]
    ]
    refetches = [row for row in refetches if row["url"][-1] in "012"]
    data_dir = write_landing_tables(tmp_path, api_refetches=refetches, **crawl_tables)
    output_dir = tmp_path / "out"
    reference = SlowCrawl(data_dir)
    saved = Collection(spark, str(output_dir))
    assert reference.walk_export() != reference.walk_refresh()

    def assert_saved_matches(expected):
        assert_same_rows(strip_container_previews(saved.rows()), expected.walk_export())
        assert_same_rows(saved.errors(), expected.walk_error_log())

    with stopped_at_rename(f"{output_dir}/_switch", 2):
        walks.walk_refresh(spark, data_dir, str(output_dir))
    assert_saved_matches(reference)
    before = repos_by_file(output_dir)
    walked_ids = []
    original_walk = Collection._walk

    def spy_walk(self, names, responses):
        walked_ids.append({row.repo_id for row in names.collect()})
        return original_walk(self, names, responses)

    # Interrupt after an old partition is moved out but before its replacement is moved in.
    monkeypatch.setattr(Collection, "_walk", spy_walk)
    with stopped_at_rename(f"{output_dir}/walk/part=*"):
        walks.walk_refresh(spark, data_dir, str(output_dir))
    assert_saved_matches(reference.refreshed)
    walks.walk_refresh(spark, data_dir, str(output_dir))
    assert_saved_matches(reference.refreshed)

    refetched_urls = {row["url"] for row in refetches}
    affected_ids = {
        row["repo_id"]
        for row in reference.select_keys()
        if row["value"] in refetched_urls
    }
    assert walked_ids == [affected_ids]
    after = repos_by_file(output_dir)
    unaffected_files = {
        path for path, repo_ids in before.items() if repo_ids.isdisjoint(affected_ids)
    }
    assert set() < unaffected_files == before.keys() & after.keys()
    assert sorted(chain(*before.values())) == sorted(chain(*after.values()))


def test_initial_walk_and_refresh_share_one_bucketed_copy_of_crawl(
    spark, tricky_dir, monkeypatch
):
    written_columns = []
    original_write = buckets.write

    def spy_write(df, *args):
        written_columns.extend(df.columns)
        original_write(df, *args)

    # Simulate a large crawl: enough input splits for all cores, and too many links for a filter.
    monkeypatch.setattr(collection, "leaves_cores_idle", lambda scan: False)
    monkeypatch.setattr(lookup, "FILTER_CAPACITY", 1)
    monkeypatch.setattr(buckets, "write", spy_write)
    result = walks.walk_refresh(spark, tricky_dir)
    assert written_columns.count("body") == 1
    assert_same_rows(
        strip_container_previews(result), SlowCrawl(tricky_dir).walk_refresh()
    )


def test_pruned_export_does_not_write_unpruned_rows(spark, tricky_dir, tmp_path):
    walks.pruned_path_export(spark, tricky_dir, str(tmp_path))
    written_tables = {path.parent.name for path in tmp_path.rglob("part-*")}
    assert written_tables == {"pruned", "visits"}


@pytest.mark.parametrize("job", [ingest.response_upsert, ingest.event_page_merge])
def test_merges_are_independent_of_refetch_order_and_batching(
    spark, tricky_dir, tmp_path, job
):
    write_landing_tables(
        tmp_path,
        **{name: load(tricky_dir, name) for name in ("repo_names", "api_responses")},
    )
    refetches = load(tricky_dir, "api_refetches")
    Random(1).shuffle(refetches)
    output_dir = f"{tmp_path}/out"
    job(spark, write_landing_tables(tmp_path, api_refetches=refetches[:50]), output_dir)

    # The refetch log still contains the first batch, so that batch is merged again.
    data_dir = write_landing_tables(tmp_path, api_refetches=refetches[50:])
    with stopped_before_commit(1):
        job(spark, data_dir, output_dir)
    assert_same_rows(
        job(spark, data_dir, output_dir), getattr(SlowCrawl(tricky_dir), job.__name__)()
    )


def test_repo_upsert_is_idempotent(spark, tricky_dir, tmp_path):
    first_run_rows = collect_rows(ingest.repo_upsert(spark, tricky_dir, str(tmp_path)))
    assert_same_rows(
        ingest.repo_upsert(spark, tricky_dir, str(tmp_path)), first_run_rows
    )
