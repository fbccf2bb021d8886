"""Check features of synthetic repositories against hand-computed values."""

import math
from datetime import date

import pytest

from forgepulse.features import backfill
from forgepulse.features.contributors import contributor_features
from forgepulse.features.deployments import deployment_features
from forgepulse.features.events import event_features
from forgepulse.features.languages import language_features
from forgepulse.features.tags import tag_features
from forgepulse.plans import features as jobs
from forgepulse.settings import FEATURE_ENDPOINTS
from forgepulse.sources.schemas import TABLE_SCHEMAS
from tests.slow_crawl import SlowCrawl
from tests.support import (
    assert_same_rows,
    parse_utc,
    make_df,
    write_landing_tables,
    get_single_row,
)


def make_single_repo_df(spark, table, **columns):
    rows = zip(*columns.values(), strict=True)
    return make_df(
        spark, table, [dict(zip(columns, row, strict=True), repo_id=1) for row in rows]
    )


def assert_includes(row, **expected):
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_contributor_features(spark):
    contributors_df = make_single_repo_df(
        spark, "repo_contributors", contributions=[50, 20, 10, 10, 5, 5]
    )
    assert_includes(
        get_single_row(contributor_features(contributors_df)),
        num_contributors=6,
        total_contributions=100,
        top1_contribution_share=0.5,
        top5_contribution_share=0.95,
        contribution_gini=0.45,
        median_contributions=10,
    )


def test_language_features(spark):
    sizes = {"Python": 60, "Rust": 30, "Shell": 5, "XSLT": 3, "Cython": 2, "CSS": None}
    languages_df = make_single_repo_df(
        spark, "repo_languages", language=sizes.keys(), bytes=sizes.values()
    )
    assert_includes(
        get_single_row(language_features(languages_df)),
        primary_language_ratio=0.6,
        top2_ratio=0.9,
        top3_ratio=0.95,
        entropy=-sum(p * math.log(p) for p in (0.6, 0.3, 0.05, 0.03, 0.02)),
        minor_lang_ratio=0.05,
        infra_ratio=0.05,
        markup_ratio=0.03,
        is_monolingual=False,
        compiled_ratio=0.3,
    )
    assert (
        get_single_row(language_features(languages_df, minor_share=0.025))[
            "minor_lang_ratio"
        ]
        == 0.02
    )


def test_tag_features(spark):
    tag_names = ["v2.1.0.dev0", "v2.0.1", "v2.00.0", "1.4.0rc1", "source-drop"]
    assert_includes(
        get_single_row(
            tag_features(
                make_single_repo_df(spark, "repo_tags", pos=range(5), name=tag_names)
            )
        ),
        num_tags=5,
        stable_tag_ratio=0.4,
        prerelease_tag_ratio=0.4,
        latest_tag_is_stable=False,
        latest_tag_is_prerelease=True,
        semver_tag_ratio=0.8,
        num_major_versions=2,
        num_minor_versions=3,
    )


def test_event_features(spark):
    events_df = make_single_repo_df(
        spark,
        "repo_events",
        type=["PushEvent", "IssuesEvent", "ForkEvent", None],
        created_at=[
            parse_utc(f"2026-01-01T{time}")
            for time in ("00:00", "00:10", "00:20", "01:00")
        ],
    )
    assert_includes(
        get_single_row(event_features(events_df)),
        num_events=4,
        num_unique_event_types=3,
        PushEvent_ratio=0.25,
        WatchEvent_ratio=0,
        dominant_event_type="ForkEvent",
        event_type_entropy=0.75 * math.log(4),
        has_IssuesEvent=1,
        has_PullRequestEvent=0,
        recent_event_density=900,
        events_per_day=96,
    )


def test_deployment_features(spark):
    deployments_df = make_single_repo_df(
        spark,
        "repo_deployments",
        ref=["v1.0.0", "main", "main", "v1.1.0rc1"],
        created_at=[parse_utc("2026-03-30T12:00"), parse_utc("2026-01-01"), None, None],
    )
    assert_includes(
        get_single_row(
            deployment_features(deployments_df, as_of=parse_utc("2026-04-03"))
        ),
        num_deployments=4,
        has_deployments=1,
        num_unique_refs=3,
        tag_based_deployment_ratio=0.5,
        deployment_recency_days=3,
    )


def test_failed_endpoint_yields_null_and_empty_endpoint_yields_zero(spark, tmp_path):
    tables = dict.fromkeys(TABLE_SCHEMAS, ()) | {
        "repos": [{"repo_id": 1, "full_name": "made-up/one"}],
        "repo_tags": [{"repo_id": 1, "pos": 0, "name": "v1.0.0"}],
        "endpoint_failures": [{"repo_id": 1, "endpoint": "tags"}] * 2,
    }
    row = get_single_row(
        jobs.repo_feature_table(spark, write_landing_tables(tmp_path, **tables))
    )
    assert_includes(
        row, num_tags=None, latest_tag_is_stable=None, num_events=0, entropy=None
    )


def test_crawl_features_match_typed_table_features(spark, tricky_dir, tmp_path):
    reference = SlowCrawl(tricky_dir)
    tables = {
        f"repo_{endpoint}": getattr(reference, f"ingest_{endpoint}")()
        for endpoint in FEATURE_ENDPOINTS
    }
    typed_dir = write_landing_tables(
        tmp_path,
        repos=reference.ingest_repos(),
        endpoint_failures=reference.failures,
        **tables,
    )
    assert_same_rows(
        jobs.crawl_feature_table(spark, tricky_dir),
        jobs.repo_feature_table(spark, typed_dir),
    )


def test_month_starts_cross_year_boundary():
    assert backfill.month_starts(date(2026, 1, 31), 2) == [
        date(2025, 12, 1),
        date(2026, 1, 1),
    ]


def test_backfill_rerun_overwrites_only_requested_snapshot(spark, tmp_path):
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    event = {"event_id": "1", "repo_id": 1, "received_at": parse_utc("2025-12-01")}
    data_dir = write_landing_tables(
        tmp_path, repos=[{"repo_id": 1}], repo_events=[event], repo_deployments=[]
    )
    output_dir = str(tmp_path / "out")
    jobs.feature_backfill(spark, data_dir, output_dir, [january, february])

    write_landing_tables(tmp_path, repo_events=[event])
    snapshots_df = jobs.feature_backfill(spark, data_dir, output_dir, [february])
    assert sorted(snapshots_df.select("as_of", "num_events").collect()) == [
        (january, 1),
        (february, 2),
    ]
