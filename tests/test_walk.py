"""Link walk tests on synthetic documents with hand-computed expected results."""

import json
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, raise_error

from forgepulse.crawl import pages as parsed
from forgepulse.crawl import walk
from forgepulse.crawl.fields import ALLOWED_KEYS
from forgepulse.crawl.retention import prune_paths
from forgepulse.crawl.walk import LinkWalk
from forgepulse.functions import json_nodes
from forgepulse.plans.walks import custom_walk
from forgepulse.runtime import fallback_settings
from forgepulse.settings import ENDPOINTS
from forgepulse.sources import buckets
from forgepulse.sources.schemas import (
    ROOT_COUNT_FIELDS,
    ROOT_FLAG_FIELDS,
    ROOT_TIMESTAMP_FIELDS,
)
from tests.support import (
    assert_same_rows,
    parse_utc,
    make_df,
    write_landing_tables,
    collect_rows,
)

TEST_API_PREFIX = "https://api.made-up.example/"


def walk_from(spark, root, documents, max_depth, keys=ALLOWED_KEYS):
    responses = [
        {
            "url": TEST_API_PREFIX + path,
            "body": json.dumps(body),
            "fetched_at": parse_utc("2026-01-01"),
        }
        for path, body in {"repos/made/up": root, **documents}.items()
    ]
    names_df = make_df(spark, "repo_names", [{"repo_id": 1, "full_name": "made/up"}])
    responses_df = make_df(spark, "api_responses", responses)
    return (
        LinkWalk.of_repositories(
            names_df, responses_df, TEST_API_PREFIX, max_depth, keys
        )
        .rows()
        .orderBy("row_index")
    )


def test_walks_complete_root_and_first_page_of_seven_endpoints(spark):
    root = {
        **{
            key: f"{TEST_API_PREFIX}things{{/id}}"
            for key in ALLOWED_KEYS
            if key.endswith("_url")
        },
        **{f"{endpoint}_url": TEST_API_PREFIX + endpoint for endpoint in ENDPOINTS},
        **dict.fromkeys(["html_url", "homepage"], "https://made-up.example/"),
        **dict.fromkeys(ROOT_TIMESTAMP_FIELDS, "2026-01-01T00:00:00Z"),
        **dict.fromkeys(ROOT_COUNT_FIELDS, 7),
        **dict.fromkeys(ROOT_FLAG_FIELDS, True),
        "owner": {"login": "made"},
    }
    pages = dict.fromkeys(ENDPOINTS, [{"id": 1}] * 30) | {
        "languages": {f"Language {number}": number for number in range(11)},
        "deployments": [{"id": 1}] * 8,
    }
    paths_df = walk_from(spark, root, pages, max_depth=1)

    rows = collect_rows(paths_df)
    assert Counter(row["depth"] for row in rows) == {0: 46, 1: 169}
    expected_dtype_counts = {"dict": 159, "str": 22, "int": 17, "bool": 11, "list": 6}
    assert Counter(row["dtype"] for row in rows) == expected_dtype_counts
    assert sum(row["is_api_url"] for row in rows) == 24
    pruned_indices = set(range(215)) - {
        row["row_index"] for row in collect_rows(prune_paths(paths_df))
    }
    assert pruned_indices == {20, 21, *range(54, 59), 72, *range(137, 141)}


def test_url_is_followed_at_first_link_in_depth_first_order(spark):
    root = {
        "a": TEST_API_PREFIX + "a",
        "b": TEST_API_PREFIX + "b",
        "c": TEST_API_PREFIX + "c",
    }
    documents = {
        "a": [TEST_API_PREFIX + "b"],
        "b": [TEST_API_PREFIX + "c"],
        "c": [TEST_API_PREFIX + "a"],
    }
    rows = collect_rows(walk_from(spark, root, documents, max_depth=2, keys=list(root)))
    assert [row["path"] for row in rows] == [
        "a",
        "a.__api_fetch__",
        "a.__api__[0]",
        "a.__api__[0].__api_fetch__",
        # Following this link to c would exceed max_depth, so c is visited from the root instead.
        "a.__api__[0].__api__[0]",
        "b",
        "c",
        "c.__api_fetch__",
        "c.__api__[0]",
    ]


def test_custom_walk_uses_start_documents_and_skips_visited_urls(spark, tmp_path):
    def make_response(path, *links):
        body = json.dumps([TEST_API_PREFIX + link for link in links])
        return {
            "url": TEST_API_PREFIX + path,
            "body": body,
            "fetched_at": parse_utc("2026-01-01"),
        }

    responses = [make_response("seen", "new"), make_response("new", "mine", "seen")]
    start_docs = [make_response("mine", "seen", "new")] * 2 + [
        {"url": TEST_API_PREFIX + "broken", "body": "[1"}
    ]
    input_dir = write_landing_tables(
        tmp_path / "given",
        api_responses=start_docs,
        api_refetches=[make_response("seen")] * 2,
    )
    result = custom_walk(
        spark,
        write_landing_tables(tmp_path, api_responses=responses),
        api_prefix=TEST_API_PREFIX,
        start_documents=f"{input_dir}/api_responses.parquet",
        visited_urls=f"{input_dir}/api_refetches.parquet",
    )
    assert [row["path"] for row in collect_rows(result.orderBy("row_index"))] == [
        "doc[0]",
        "doc[1]",
        "doc[1].__api_fetch__",
        "doc[1].__api__[0]",
        "doc[1].__api__[1]",
    ]


def test_deep_walk_avoids_level_by_level_extraction_for_ordinary_pages(
    spark, monkeypatch
):
    original_nodes = json_nodes.nodes
    error_col = raise_error("cut").cast("string")
    monkeypatch.setattr(
        json_nodes,
        "nodes",
        lambda _, *args, **kwargs: original_nodes(error_col, *args, **kwargs),
    )
    documents = {"a": [{"b": TEST_API_PREFIX + "b"}], "b": [1.5]}
    # One page per Arrow batch forces the walk to be assembled across batches.
    with fallback_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        rows = collect_rows(
            walk_from(
                spark, {"a": TEST_API_PREFIX + "a"}, documents, max_depth=3, keys=["a"]
            )
        )
    assert [
        row["key"] for row in rows
    ] == "a __api_fetch__ [0] b __api_fetch__ [0]".split()


def test_page_parser_matches_column_expression_extraction(spark):
    escapes = r'"\u001f\\u001f\/\ud83d\ude00\ud800 \udc00\\ud800\u007f\u2028\b\""'
    links = [
        TEST_API_PREFIX + "a",
        TEST_API_PREFIX + "b{/c}",
        {"": {"d": TEST_API_PREFIX + "{"}},
        TEST_API_PREFIX + "a",
        TEST_API_PREFIX + "é" * 200,
    ]
    padded = [
        {"p": "é" * width, 'q"': [-1.5, True, None, "\x1b"]} for width in range(85, 120)
    ]
    texts = [None, "7", '"x"', " [ ] ", json.dumps(links), json.dumps(padded, indent=1)]
    texts.append(
        f'{{"x": [1.50, -0, 1E400, {"7" * 5000}], "x": {{{escapes}: [{escapes}, {{}}]}}}}'
    )
    input_df = spark.createDataFrame(
        list(enumerate(texts)), "id int, text string"
    ).coalesce(1)
    outline_exprs = ["outline.num_nodes", "sort_array(outline.links)"]
    for settings in [(TEST_API_PREFIX, 0, "doc"), (TEST_API_PREFIX, 3, "")]:
        for column, parse, extract, select_exprs in [
            ("outline", parsed.with_outlines, walk._extract_outline, outline_exprs),
            ("nodes", parsed.with_nodes, walk._extract_nodes, ["nodes"]),
        ]:
            expected = input_df.withColumn(
                column, extract(json_nodes.to_cell("text"), *settings)
            )
            actual = parse(input_df, *settings)
            assert_same_rows(
                actual.selectExpr("id", *select_exprs),
                expected.selectExpr("id", *select_exprs),
            )


def test_batched_pages_handle_depth_escapes_and_invalid_utf8_independently(spark):
    long_key_doc = {"\U0001f600" * 130: ["\\", '\\"', "]", {"a b": [[], {}]}]}
    texts = [
        json.dumps(long_key_doc, indent=1).encode(),
        b"null",
        json.dumps([long_key_doc, long_key_doc]).encode(),
    ]
    # Intentionally invalid UTF-8.
    texts.append(b'{"\xff": ["\xe2\x82", "\xed\xa0\x80\xf0\x9f\x98\xc0\x80"]}')
    rows = [(depth, text) for depth in (3, 0, 1) for text in texts]
    input_df = spark.createDataFrame(rows, "depth int, text binary").coalesce(1)
    input_df = input_df.withColumn("text", col("text").cast("string"))
    settings = TEST_API_PREFIX, col("depth"), ""
    expected_nodes = walk._extract_nodes(
        json_nodes.to_cell(make_valid_utf8("text")), *settings
    )
    assert (
        parsed.with_nodes(input_df, *settings).collect()
        == input_df.select("depth", expected_nodes).collect()
    )


@pytest.mark.parametrize("texts", [["[[1]", "[2]]"], ['"a', '"b']])
def test_malformed_page_is_not_merged_with_next_page(spark, texts):
    input_df = spark.createDataFrame(zip(texts), "text string").coalesce(1)
    with pytest.raises(PythonException, match="not valid JSON"):
        parsed.with_nodes(input_df, TEST_API_PREFIX, 2, "").collect()


def test_walk_handles_url_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(7).cast("bigint"))
    root = {"a": TEST_API_PREFIX + "a", "b": TEST_API_PREFIX + "gone"}
    documents = {"a": [TEST_API_PREFIX + "gone"], "unlinked": [1]}
    rows = collect_rows(walk_from(spark, root, documents, max_depth=2, keys=list(root)))
    expected_paths = "a a.__api_fetch__ a.__api__[0] a.__api__[0].__api_error__ b"
    assert [row["path"] for row in rows] == expected_paths.split()


def test_walks_page_exceeding_parser_nesting_limit(spark):
    body = f'["{TEST_API_PREFIX}gone", {"[" * 12_000}{"]" * 12_000}]'
    start_df = spark.createDataFrame([("start", body)], "start_url string, body string")
    result = LinkWalk.of_documents(
        start_df, make_df(spark, "api_responses", []), TEST_API_PREFIX, 2
    ).rows()
    paths = [row.path for row in sorted(result.select("row_index", "path").collect())]
    assert paths == ["[0]", "[0].__api_error__", "[1]", "[1][0]", "[1][0][0]"]


def test_bucket_count_scales_with_rows_per_split(spark):
    num_cores = spark.sparkContext.defaultParallelism
    single_partition_df = spark.range(
        2 * num_cores * buckets.ROWS_PER_BUCKET + 1, numPartitions=1
    )
    assert buckets.estimate_num_buckets(single_partition_df) == 3 * num_cores
