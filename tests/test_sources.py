"""Tests for landing zone reads and export guarantees."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from forgepulse.plans import crawl, ingest, insights
from forgepulse.runtime import scratch_path
from forgepulse.sources import files
from forgepulse.sources.exports import ExportStore, publish
from forgepulse.sources.landing import LandingZone, SchemaMismatchError
from forgepulse.sources.schemas import TABLE_SCHEMAS
from tests.slow_crawl import SlowCrawl
from tests.support import (
    assert_same_rows,
    write_landing_tables,
    load,
    collect_rows,
    stopped_at_rename,
)

KEY_VALUE_SCHEMA = "key int, value string"


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, KEY_VALUE_SCHEMA)


def values(df):
    return sorted(row.value for row in df.collect())


def test_upsert_replaces_by_key_and_rewrites_only_affected_partitions(spark, tmp_path):
    store = ExportStore(spark, str(tmp_path))

    def upsert(*rows):
        store.upsert(
            "t",
            make_key_value_df(spark, *rows).selectExpr("*", "key % 2 AS odd"),
            ["key"],
            "odd",
        )
        return set(tmp_path.glob("t/odd=0/*"))

    upsert((1, "a"), (2, "b"), (4, "c"))
    assert (
        upsert((2, "d"), (3, "e")) == upsert((3, "g")) == upsert((3, "g")) == upsert()
    )
    assert (
        values(store.read("t"))
        == values(spark.read.parquet(f"{tmp_path}/t"))
        == list("acdg")
    )


@pytest.mark.parametrize(
    "target", ["_switch/first", "first", "_switch/second", "_superseded/*"]
)
def test_multi_table_replace_is_atomic_when_interrupted(spark, tmp_path, target):
    old_df = make_key_value_df(spark, (1, "old"))
    new_df = make_key_value_df(spark, (1, "new"))
    store = publish(str(tmp_path), first=old_df, second=old_df)
    with stopped_at_rename(f"{tmp_path}/{target}"):
        store.replace(first=new_df, second=new_df)
    assert values(store.read("first")) == values(store.read("second")) == ["new"]

    store.replace(third=old_df)
    assert (
        values(spark.read.parquet(f"{tmp_path}/first", f"{tmp_path}/second"))
        == ["new"] * 2
    )


def test_replace_partitions_is_atomic_when_interrupted(spark, tmp_path):
    store = ExportStore(spark, str(tmp_path))
    store.replace_partitions(
        "t", make_key_value_df(spark, *enumerate("abcd")), "key", range(4)
    )
    with stopped_at_rename(f"{tmp_path}/t/key=1"):
        store.replace_partitions(
            "t", make_key_value_df(spark, *enumerate("xy")), "key", range(3)
        )
    assert sorted(store.read("t").collect()) == [(0, "x"), (1, "y"), (3, "d")]


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_file_helpers_accept_paths_with_or_without_scheme(spark, tmp_path, scheme):
    base_dir = f"{scheme}{tmp_path}"
    files.write_text(spark, f"{base_dir}/first", "é")
    files.rename(spark, f"{base_dir}/first", f"{base_dir}/inner/second")
    assert files.list_names(spark, f"{base_dir}/inner") == ["second"]
    assert files.read_text(spark, f"{base_dir}/inner/second") == "é"
    assert not files.exists(spark, f"{base_dir}/first")


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    edge_cases = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        ",",
        "\n",
        "\r",
        "a\r\nb",
        "\t",
    ]
    edge_cases += ["#x", "null", "\x00", "\x00x", "﻿x", "팀🚀 ", '"\n,"', "x" * 50_000]
    df = spark.createDataFrame(
        [(text, number, text, text) for number, text in enumerate(edge_cases)],
        "first string, number int, middle string, last string",
    )
    assert_same_rows(publish(str(tmp_path), "csv", rows=df).read("rows"), df)


def test_empty_csv_overwrites_previous_export_and_keeps_header(spark, tmp_path):
    publish(str(tmp_path), "csv", rows=make_key_value_df(spark, (1, "old")))
    assert (
        values(
            publish(str(tmp_path), "csv", rows=make_key_value_df(spark)).read("rows")
        )
        == []
    )
    assert spark.read.csv(f"{tmp_path}/rows", header=True).columns == ["key", "value"]


def test_publish_never_loses_existing_data(spark, tmp_path):
    old_df = make_key_value_df(spark, (1, "old"))
    new_df = make_key_value_df(spark, (1, "new"))
    publish(str(tmp_path), first=old_df, second=old_df)
    failing_df = new_df.withColumn(
        "value", raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        publish(str(tmp_path), first=new_df, second=failing_df)
    assert values(ExportStore(spark, str(tmp_path)).read("first")) == ["old"]

    assert values(publish(str(tmp_path), first=new_df).read("first")) == ["new"]
    (superseded_path,) = tmp_path.glob("_superseded/*/first")
    assert values(spark.read.parquet(str(superseded_path))) == ["old"]

    (tmp_path / "notes").mkdir()
    with pytest.raises(FileExistsError, match="not an export"):
        publish(str(tmp_path), notes=new_df)


def test_jsonl_scan_matches_parquet_and_writes_failures_separately(
    spark, tricky_dir, tmp_path
):
    responses = load(tricky_dir, "api_responses")
    lines = [
        json.dumps(row, default=lambda timestamp: timestamp.isoformat())
        for row in responses
    ]
    (tmp_path / "api_responses.jsonl").write_text("\n".join(lines))
    assert_same_rows(LandingZone(spark, str(tmp_path)).read("api_responses"), responses)

    expected = SlowCrawl(tricky_dir).scan_responses()
    assert_same_rows(
        crawl.scan_responses(spark, str(tmp_path), f"{tmp_path}/out"), expected
    )
    failures_df = spark.read.parquet(f"{tmp_path}/out/failures").select(
        "url", "outcome"
    )
    expected_failures = {
        row["url"]: row["outcome"] for row in expected if row["outcome"] != "success"
    }
    assert dict(failures_df.collect()) == expected_failures


def test_ingestion_writes_failed_repos_and_full_payloads(spark, tricky_dir, tmp_path):
    ingest.ingest_events(spark, tricky_dir, str(tmp_path))
    failures_df = spark.read.parquet(f"{tmp_path}/failures")
    expected = [
        row for row in SlowCrawl(tricky_dir).failures if row["endpoint"] == "events"
    ]
    assert_same_rows(failures_df.select("repo_id", "endpoint"), expected)
    assert failures_df.filter("outcome = 'success'").isEmpty()
    opened_events = collect_rows(
        spark.read.parquet(f"{tmp_path}/rows").filter("action = 'opened'")
    )
    assert {row["payload"] for row in opened_events} == {'{"action":"opened"}'}


def test_validation_quarantines_full_rows_with_table_and_reason(spark, tmp_path):
    orphan_row = {"repo_id": 2, "login": "made-up"}
    tables = dict.fromkeys(TABLE_SCHEMAS, ()) | {
        "repos": [{"repo_id": 1}],
        "repo_contributors": [orphan_row] * 3,
        "repo_tags": [{"repo_id": 1, "pos": 0}, {"repo_id": 1, "pos": 1, "name": ""}],
    }
    insights.archive_validation(
        spark, write_landing_tables(tmp_path, **tables), f"{tmp_path}/out"
    )
    quarantined = (
        spark.read.parquet(f"{tmp_path}/out/quarantine").orderBy("reason").collect()
    )
    assert [
        (r.table_name, r.reason, json.loads(r.record), r.num_rows) for r in quarantined
    ] == [
        ("repo_tags", "incomplete", {"repo_id": 1, "pos": 0}, 1),
        ("repo_contributors", "orphan", orphan_row, 1),
        ("repo_contributors", "repeated", orphan_row, 2),
    ]


def test_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    invalid_df = spark.range(1).selectExpr("id AS repo_id", "'7' AS contributions")
    invalid_df.write.parquet(f"{tmp_path}/repo_contributors.parquet")
    error_pattern = "login should be string but is missing.*contributions should be bigint but is string"
    with pytest.raises(SchemaMismatchError, match=error_pattern):
        insights.archive_validation(spark, str(tmp_path))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="repos"):
        LandingZone(spark, str(tmp_path)).read("repos")


def test_scratch_path_requires_shared_storage_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "stage")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch_path(session, "stage").startswith(
        "hdfs:///shared/forgepulse-app/stage-"
    )
