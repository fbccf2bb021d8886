"""Check physical plans for performance problems that timing on small tables would not reveal."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, right

from forgepulse.cli import discover_jobs
from forgepulse.crawl.merge import select_best_attempts, merge_refetches
from forgepulse.crawl.redaction import redact_responses
from forgepulse.crawl.responses import union_attempts, look_up_urls, prefilter_responses
from forgepulse.crawl.walk import LinkWalk
from forgepulse.operators import lookup
from forgepulse.runtime import fallback_settings
from forgepulse.settings import API_PREFIX
from forgepulse.sources import buckets
from forgepulse.sources.landing import LandingZone
from tests.slow_crawl import SlowCrawl, strip_container_previews
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with auto-broadcast joins disabled."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with fallback_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


def test_redaction_processes_body_in_single_pass(spark, tricky_dir, plan_of):
    plan = plan_of(
        redact_responses(LandingZone(spark, tricky_dir).read("api_responses"))
    )
    assert plan.count(") ArrowEvalPython") == plan.count("parseJson") == 1
    assert "Exchange" not in plan and "sequence(" not in plan


def test_feature_table_scans_each_table_once_and_prunes_payload(
    spark, tricky_dir, plan_of
):
    plan = plan_of(discover_jobs()["repo_feature_table"](spark, tricky_dir))
    assert plan.count("ReadSchema") == 7
    assert "payload" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "health_score",
        "order_url_fields",
        "language_totals",
        "governance_summary",
        "owner_rollup",
    ],
)
def test_plan_has_no_python_udf_cartesian_product_or_forced_broadcast(
    spark, tricky_dir, plan_of, job
):
    plan = plan_of(discover_jobs()[job](spark, tricky_dir))
    for operator in ("EvalPython", "CartesianProduct", "Broadcast"):
        assert operator not in plan


def shuffled_columns(plan):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [
        name.partition("#")[0]
        for columns in exchange_inputs
        for name in columns.split(", ")
    ]


def test_link_reports_do_not_shuffle_linked_bodies(spark, tricky_dir, plan_of):
    landing_zone = LandingZone(spark, tricky_dir)
    walk = LinkWalk.of_repositories(
        landing_zone.read("repo_names"),
        landing_zone.read("api_responses"),
        API_PREFIX,
        1,
    )
    for report_df in (
        walk.errors(),
        discover_jobs()["endpoint_coverage"](spark, tricky_dir),
    ):
        shuffled = shuffled_columns(plan_of(report_df))
        assert "url" in shuffled and "body" not in shuffled


def test_root_documents_are_shuffled_once(spark, tricky_dir, plan_of):
    assert (
        shuffled_columns(
            plan_of(discover_jobs()["repo_documents"](spark, tricky_dir))
        ).count("body")
        == 1
    )


def test_walk_does_not_shuffle_linked_bodies_or_numbered_rows(
    spark, tricky_dir, plan_of
):
    shuffled = shuffled_columns(
        plan_of(discover_jobs()["deep_walk"](spark, tricky_dir, max_depth=1))
    )
    assert "nodes" in shuffled and not {"body", "row_index", "example_value"} & set(
        shuffled
    )


@pytest.fixture(scope="module")
def bucketed_dir(spark, tricky_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("it's bucketed"))
    discover_jobs()["bucket_responses"](spark, tricky_dir, output_dir, num_buckets=3)
    return output_dir


@pytest.mark.parametrize(
    "job", ["deep_walk", "custom_walk", "repo_documents", "endpoint_coverage"]
)
def test_job_never_shuffles_bucketed_bodies(
    spark, tricky_dir, bucketed_dir, plan_of, monkeypatch, job
):
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        write_plans.append(plan_of(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    result_df = discover_jobs()[job](spark, bucketed_dir)
    all_plans = "".join([*write_plans, plan_of(result_df)])
    assert "Bucketed: true" in all_plans and "bitmap" not in all_plans
    assert "body" not in shuffled_columns(all_plans)
    assert_same_rows(
        strip_container_previews(result_df), getattr(SlowCrawl(tricky_dir), job)()
    )


@pytest.mark.parametrize("way", ["filtered", "beyond the filter", "bucketed"])
def test_merge_refetches_selects_best_attempts_for_each_strategy(
    spark, tricky_dir, bucketed_dir, monkeypatch, way
):
    if way == "beyond the filter":
        monkeypatch.setattr(lookup, "FILTER_CAPACITY", 1)
    responses_df = LandingZone(
        spark, bucketed_dir if way == "bucketed" else tricky_dir
    ).read("api_responses")
    refetches_df = LandingZone(spark, tricky_dir).read("api_refetches")
    merged_df = merge_refetches(responses_df, refetches_df)
    assert bool(buckets.count(merged_df, "url")) == (way != "filtered")
    assert_same_rows(
        merged_df,
        select_best_attempts(union_attempts(responses_df, refetches_df)).select(
            responses_df.columns
        ),
    )


def test_lookup_after_merging_refetches_does_not_shuffle_or_sort_bodies(
    spark, tricky_dir, bucketed_dir, plan_of
):
    refetches_df = LandingZone(spark, tricky_dir).read("api_refetches")
    merged_df = merge_refetches(
        LandingZone(spark, bucketed_dir).read("api_responses"), refetches_df
    )
    plan = plan_of(look_up_urls(refetches_df.select("url").distinct(), merged_df))
    assert set(shuffled_columns(plan)) == {"url"} and "bitmap" not in plan
    assert not re.search(r"\) Sort\nInput.*body#", plan)


def test_walk_falls_back_to_bucketing_when_filter_capacity_is_exceeded(
    spark, tricky_dir, plan_of, monkeypatch
):
    filtered_df = discover_jobs()["deep_walk"](spark, tricky_dir, max_depth=1)
    monkeypatch.setattr(lookup, "FILTER_CAPACITY", 1)
    bucketed_df = discover_jobs()["deep_walk"](spark, tricky_dir, max_depth=1)
    assert "bitmap" in plan_of(filtered_df) and "bitmap" not in plan_of(bucketed_df)
    assert_same_rows(bucketed_df, filtered_df)


def test_refresh_resolves_hot_root_urls_in_merged_responses(
    spark, tricky_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "REQUESTS_PER_SALT", 1)
    result_df = discover_jobs()["walk_refresh"](spark, tricky_dir)
    assert_same_rows(
        strip_container_previews(result_df), SlowCrawl(tricky_dir).walk_refresh()
    )


def test_deep_refresh_does_not_rebucket_responses(spark, tricky_dir, monkeypatch):
    has_body_per_write = []
    original_write = buckets.write

    def write_spy(df, *args):
        has_body_per_write.append("body" in df.columns)
        original_write(df, *args)

    monkeypatch.setattr(buckets, "write", write_spy)
    refreshed_df = discover_jobs()["walk_refresh"](spark, tricky_dir, max_depth=2)
    assert has_body_per_write == [True, False]
    repo_names_df, responses_df, refetches_df = map(
        LandingZone(spark, tricky_dir).read,
        ("repo_names", "api_responses", "api_refetches"),
    )
    merged_df = select_best_attempts(union_attempts(responses_df, refetches_df)).select(
        responses_df.columns
    )
    assert_same_rows(
        refreshed_df,
        LinkWalk.of_repositories(repo_names_df, merged_df, API_PREFIX, 2).rows(),
    )


def test_salting_hot_urls_does_not_change_walk_output(
    spark, tricky_dir, bucketed_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "REQUESTS_PER_SALT", 1)
    result_df = discover_jobs()["deep_walk"](spark, bucketed_dir)
    assert_same_rows(
        strip_container_previews(result_df), SlowCrawl(tricky_dir).deep_walk()
    )


def test_prefilter_drops_unrequested_endpoints_for_large_url_sets(spark):
    responses_df = spark.range(3000).selectExpr(
        "id || if(id % 3 = 0, '/tags', '/events') AS url"
    )
    requested_urls_df = spark.range(3_000_000).selectExpr("concat(id, '/tags') AS url")
    assert prefilter_responses(responses_df, requested_urls_df).groupBy(
        right("url", lit(4))
    ).count().collect() == [("tags", 1000)]
