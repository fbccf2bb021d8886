"""Tests for classifying deep walk paths, using synthetic documents."""

import json

from pyspark.sql.functions import raise_error

from forgepulse.crawl import walk
from forgepulse.functions import json_nodes
from forgepulse.plans.walks import classify_paths
from tests.support import parse_utc, write_landing_tables

TEST_API_PREFIX = "https://api.made-up.example/"


def test_classifies_paths_without_level_by_level_parsing(spark, tmp_path, monkeypatch):
    original_nodes = json_nodes.nodes
    error_expr = raise_error("cut").cast("string")
    monkeypatch.setattr(
        json_nodes,
        "nodes",
        lambda _, *args, **kwargs: original_nodes(error_expr, *args, **kwargs),
    )
    documents = {
        "repos/made/up": {"size": 1, "tags_url": TEST_API_PREFIX + "tags"},
        "tags": [{"id": 1, "url": TEST_API_PREFIX + "gone"}],
    }
    responses = [
        {
            "url": TEST_API_PREFIX + path,
            "body": json.dumps(body),
            "fetched_at": parse_utc("2026-01-01"),
        }
        for path, body in documents.items()
    ]
    repo_names = [{"repo_id": 1, "full_name": "made/up"}]
    classified_df = classify_paths(
        spark,
        write_landing_tables(tmp_path, repo_names=repo_names, api_responses=responses),
        TEST_API_PREFIX,
    )
    assert [row[2:] for row in sorted(classified_df.collect())] == [
        ("size", "statistic", "keep"),
        ("tags_url", "tags", "aggregate"),
        ("tags_url.__api_fetch__", "tags", "aggregate"),
        ("tags_url.__api__[0]", "tags", "aggregate"),
        ("tags_url.__api__[0].id", "identifier", "drop"),
        ("tags_url.__api__[0].url", "link", "drop"),
        ("tags_url.__api__[0].url.__api_error__", "link", "drop"),
    ]


def two_tagged_repositories(data_dir, num_missing):
    """Write two repositories whose tags pages link to one shared page and to URLs with no response."""
    documents = {"shared": {"id": 1}}
    for name in "ab":
        missing_urls = [f"{TEST_API_PREFIX}{name}/gone/{i}" for i in range(num_missing)]
        documents[f"repos/made/{name}"] = {"tags_url": f"{TEST_API_PREFIX}{name}/tags"}
        documents[f"{name}/tags"] = [TEST_API_PREFIX + "shared", *missing_urls]
    responses = [
        {
            "url": TEST_API_PREFIX + path,
            "body": json.dumps(body),
            "fetched_at": parse_utc("2026-01-01"),
        }
        for path, body in documents.items()
    ]
    repo_names = [
        {"repo_id": 1, "full_name": "made/a"},
        {"repo_id": 2, "full_name": "made/b"},
    ]
    return write_landing_tables(
        data_dir, repo_names=repo_names, api_responses=responses
    )


def test_classifies_missing_links_without_materializing_a_row_per_link(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []
    original_materialize = walk.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(walk, "materialize", materialize_spy)
    classified_df = classify_paths(
        spark, two_tagged_repositories(tmp_path, 50), TEST_API_PREFIX
    )
    suffixes = ["", ".__api_fetch__", ".__api__[0]", ".__api__[0].__api_fetch__"]
    suffixes.append(".__api__[0].__api__.id")
    for index in range(1, 51):
        suffixes += [f".__api__[{index}]", f".__api__[{index}].__api_error__"]
    assert [row[:3] for row in sorted(classified_df.collect())] == [
        (repo_id, row_index, f"tags_url{suffix}")
        for repo_id in (1, 2)
        for row_index, suffix in enumerate(suffixes)
    ]
    assert max(df.count() for df in materialized_dfs) == 6


def test_joins_nodes_only_for_shared_pages(spark, tmp_path, monkeypatch):
    joined_urls = []
    original_lookup = walk.salted_lookup

    def lookup_spy(walks_df, pages_df, *args, **kwargs):
        if "nodes" in pages_df.columns:
            joined_urls.extend(page.url for page in pages_df.collect())
        return original_lookup(walks_df, pages_df, *args, **kwargs)

    monkeypatch.setattr(walk, "salted_lookup", lookup_spy)
    assert (
        classify_paths(
            spark, two_tagged_repositories(tmp_path, 0), TEST_API_PREFIX
        ).count()
        == 10
    )
    assert joined_urls == [TEST_API_PREFIX + "shared"]
