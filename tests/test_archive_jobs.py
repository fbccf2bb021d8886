"""Tests for the archive sync, reporting and redaction jobs, with default and custom settings."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from forgepulse import cli
from forgepulse.crawl import redaction, retention
from forgepulse.crawl.ingest import ELEMENT_FIELDS
from forgepulse.crawl.policy import Rule
from forgepulse.crawl.sync import ACCOUNT_FIELDS, ENDPOINT_KEY_COLUMNS
from forgepulse.insights.survival import survival_curves
from forgepulse.insights.validation import REQUIRED_COLUMNS
from forgepulse.plans import crawl, features, ingest, insights
from forgepulse.settings import API_PREFIX
from forgepulse.sources.landing import LandingZone
from forgepulse.sources.schemas import TABLE_SCHEMAS
from tests.slow_crawl import SlowCrawl, walk_nodes, kind, outcome, parse_json, typed
from tests.support import (
    assert_same_rows,
    parse_utc,
    make_df,
    write_landing_tables,
    load,
    get_single_row,
    collect_rows,
    run_reference_sql,
)


def response(path, body):
    return {
        "url": API_PREFIX + path,
        "body": json.dumps(body),
        "fetched_at": parse_utc("2026-03-01"),
    }


def read_saved_rows(spark, data_dir, table):
    return collect_rows(LandingZone(spark, str(data_dir)).read(table))


def reference_fresh_rows(reference, root, endpoint):
    if (body := reference._endpoint(root, endpoint)) is None:
        return None
    if endpoint == "languages":
        return [
            {"language": name, "bytes": typed(n, "", "bigint")}
            for name, n in body.items()
        ]
    field_specs = ELEMENT_FIELDS[endpoint] | ACCOUNT_FIELDS.get(endpoint, {})
    fetched_at = reference.responses[root[f"{endpoint}_url"]]["fetched_at"]
    return [
        {
            name: typed(item, *spec)
            for name, spec in field_specs.items()
            if name != "payload"
        }
        | {"pos": pos, "received_at": fetched_at}
        for pos, item in enumerate(body)
    ]


def reference_sync(data_dir, endpoint):
    """Return an endpoint's expected report rows and synced table, excluding payloads."""
    reference = SlowCrawl(data_dir)
    key_column = ENDPOINT_KEY_COLUMNS[endpoint]
    rows_by_repo, report = defaultdict(list), []
    for row in sorted(
        load(data_dir, f"repo_{endpoint}"), key=lambda row: row.get("pos", 0)
    ):
        rows_by_repo[row["repo_id"]].append(row)
    known_repo_ids = {row["repo_id"] for row in load(data_dir, "repos")}
    prior_failures = {
        (row["repo_id"], row["endpoint"]) for row in load(data_dir, "endpoint_failures")
    }
    for repo_id, root in reference._roots():
        existing, incoming = rows_by_repo[repo_id], reference_fresh_rows(
            reference, root, endpoint
        )
        if incoming is None:
            action, synced = "failed", existing
        elif endpoint == "languages" or (
            endpoint in ("contributors", "tags") and len(incoming) < 30
        ):
            action, synced = "replaced", incoming
        else:
            upserts = {}
            for row in incoming:
                upserts.setdefault(row[key_column], row)
            upserts.pop(None, None)
            merged = [
                *upserts.values(),
                *(row for row in existing if row[key_column] not in upserts),
            ]
            action, synced = "merged", [
                row | {"pos": pos} for pos, row in enumerate(merged)
            ]
        rows_by_repo[repo_id] = synced
        old_keys, new_keys = (
            {row[key_column] for row in rows} - {None} for rows in (existing, synced)
        )
        is_incomplete = (repo_id, endpoint) in prior_failures and action != "replaced"
        is_incomplete |= repo_id not in known_repo_ids and action == "failed"
        counts = (
            len(existing),
            len(synced),
            len(new_keys - old_keys),
            len(old_keys - new_keys),
        )
        report.append((repo_id, endpoint, action, *counts, is_incomplete))
    columns = TABLE_SCHEMAS[f"repo_{endpoint}"].keys() - {"repo_id", "payload"}
    rows = [(repo_id, row) for repo_id in rows_by_repo for row in rows_by_repo[repo_id]]
    return report, [
        {"repo_id": repo_id} | {name: row[name] for name in columns}
        for repo_id, row in rows
    ]


def test_archive_sync_matches_reference_and_is_idempotent(spark, data_dir, tmp_path):
    first_dir = f"{tmp_path}/first"
    second_dir = f"{tmp_path}/second"
    report = ingest.archive_sync(spark, data_dir, first_dir).collect()
    for endpoint in ENDPOINT_KEY_COLUMNS:
        expected_report, expected_rows = reference_sync(data_dir, endpoint)
        assert sorted(row for row in report if row.endpoint == endpoint) == sorted(
            expected_report
        )
        synced_df = spark.read.parquet(f"{first_dir}/repo_{endpoint}")
        assert_same_rows(synced_df.drop("payload"), expected_rows)
    expected_repos = [
        (row["repo_id"], row["updated_at"]) for row in SlowCrawl(data_dir).repo_upsert()
    ]
    assert Counter(
        (x["repo_id"], x["updated_at"])
        for x in read_saved_rows(spark, first_dir, "repos")
    ) == (Counter(expected_repos))

    ingest.archive_sync(spark, data_dir, second_dir, archive_dir=first_dir)
    for table in ("repos", "endpoint_failures", *REQUIRED_COLUMNS):
        assert spark.read.parquet(f"{first_dir}/{table}").dtypes == list(
            TABLE_SCHEMAS[table].items()
        )
        assert_same_rows(
            read_saved_rows(spark, second_dir, table),
            read_saved_rows(spark, first_dir, table),
        )
    with pytest.raises(ValueError, match="new folder"):
        ingest.archive_sync(spark, data_dir, first_dir, archive_dir=first_dir)


def test_health_report_matches_individual_reports_on_cleaned_archive(
    spark, data_dir, tmp_path
):
    tables = {name: load(data_dir, name) for name in ("repos", "endpoint_failures")}
    expected = {row["repo_id"]: {"num_quarantined": 0} for row in tables["repos"]}
    for name, required_columns in REQUIRED_COLUMNS.items():
        rows = [row for row in load(data_dir, name) if row["repo_id"] in expected]
        valid_rows = {
            repr(row): row for row in rows if None not in map(row.get, required_columns)
        }
        tables[name] = list(valid_rows.values())
        for sign, counted_rows in ((1, rows), (-1, tables[name])):
            for row in counted_rows:
                expected[row["repo_id"]]["num_quarantined"] += sign
    clean_dir = write_landing_tables(
        tmp_path / "clean", **dict.fromkeys(TABLE_SCHEMAS, ()) | tables
    )
    sql_jobs = "repo_feature_table peer_percentiles bus_factor issue_responsiveness"
    reports = [
        run_reference_sql(name, clean_dir)
        for name in [*sql_jobs.split(), "pull_request_outcomes"]
    ]
    reports += [
        insights.maintainer_absence(spark, clean_dir),
        insights.review_coverage(spark, clean_dir),
    ]
    for row in (row for report in reports for row in collect_rows(report)):
        expected[row["repo_id"]] |= row
    masked_columns = {
        "contributors": "bus_factor",
        "events": "median_response_hours merge_ratio review_ratio",
    }
    failures = {(x["repo_id"], x["endpoint"]) for x in tables["endpoint_failures"]}
    failures = {
        (repo_id, endpoint) for repo_id, endpoint in failures if repo_id in expected
    }
    for repo_id, endpoint in failures:
        expected[repo_id] |= dict.fromkeys(masked_columns.get(endpoint, "").split())

    result_df = insights.health_report(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(
        result_df,
        [{x: row.get(x) for x in result_df.columns} for row in expected.values()],
    )
    text = "".join(path.read_text() for path in tmp_path.glob("out/reports/part-*"))
    documents = [json.loads(line) for line in text.splitlines()]
    assert {
        (x["repo_id"], name) for x in documents for name in x["failed_endpoints"]
    } == failures
    assert not any(
        word in text for word in ("http", "login", "actor_id", "contributor_id")
    )
    assert pq.read_table(tmp_path / "out/quarantine").num_rows > 0


def reference_redaction(value, drop_counts, pattern=""):
    if kind(value) == "list":
        return [
            reference_redaction(item, drop_counts, f"{pattern}[]") for item in value
        ]
    if kind(value) != "dict":
        return value
    redacted = {}
    for key, child in value.items():
        child_pattern = f"{pattern}.{key}" if pattern else key
        if key in redaction.IDENTIFIER_KEYS:
            drop_counts["num_identifiers"] += 1
        elif child_pattern not in retention.FEATURE_LINKS and (
            key == "homepage" or f"_{key}"[-4:] == "_url"
        ):
            drop_counts["num_links"] += 1
        elif child_pattern in redaction.PRIVATE_PATTERNS:
            drop_counts["num_other"] += 1
        else:
            redacted[key] = reference_redaction(child, drop_counts, child_pattern)
    return redacted


def test_redaction_matches_reference_and_is_idempotent(spark, data_dir, tmp_path):
    def list_nodes(value):
        return [(segments, kind(node), node) for segments, node in walk_nodes([value])]

    redacted_df = crawl.redacted_crawl_export(spark, data_dir, str(tmp_path))
    actual_by_url = {row["url"]: row for row in collect_rows(redacted_df)}
    for row in load(data_dir, "api_responses"):
        drop_counts = dict.fromkeys(redaction.REDACTION_COUNTS, 0)
        actual = actual_by_url.pop(row["url"])
        if outcome(row) == "success":
            expected_nodes = list_nodes(
                reference_redaction(parse_json(row["body"]), drop_counts)
            )
            assert (list_nodes(parse_json(actual["body"])), actual["num_kept"]) == (
                expected_nodes,
                len(expected_nodes) - 1,
            )
        else:
            assert (actual["body"], actual["num_kept"]) == (None, 0)
        assert actual.items() >= {"outcome": outcome(row), **drop_counts}.items()
    assert not actual_by_url
    assert spark.read.parquet(f"{tmp_path}/api_responses").columns == list(
        TABLE_SCHEMAS["api_responses"]
    )
    rerun_df = crawl.redacted_crawl_export(spark, str(tmp_path))
    assert rerun_df.groupBy().sum(*redaction.REDACTION_COUNTS).first() == (0, 0, 0)


def test_redaction_preserves_source_text_at_any_depth(spark, tmp_path):
    def nest_deeply(inner):
        return '{"a":[' * 3000 + inner + "]}" * 3000

    values = r'[1.50,-0,1e400,"\u00e9\/\ud800\\","],\"id\":{"]'
    expected_by_input = {
        nest_deeply('{"id": {"url": [1]}}'): nest_deeply("{}"),
        rf' {{"\u0069d": 1, "x": {values} , "url": [], "x": null, "\u001f\u00e9": {{ }} }} ': (
            rf'{{"x":{values},"x":null,"\u001Fé":{{}}}}'
        ),
        '{"": {"custom_properties": 1, "email": "", "tags_url": 2}}': '{"":{"tags_url":2}}',
    }
    responses = [
        {**response(str(i), None), "body": body}
        for i, body in enumerate(expected_by_input)
    ]
    result_df = crawl.redacted_crawl_export(
        spark, write_landing_tables(tmp_path, api_responses=responses)
    )
    actual = result_df.orderBy("url").select("body", "num_identifiers").collect()
    assert actual == [(body, 1) for body in expected_by_input.values()]


def test_custom_rules_apply_to_redaction_stripping_and_classification(spark, tmp_path):
    rules = [
        {"action": "keep", "group": "wanted", "patterns": ["items[].id"]},
        {"action": "drop", "group": "text", "key_endings": ["_note"]},
    ]
    nested = {"id": 0, "last": 1.5}
    for _ in range(30):
        nested = {"a": [nested]}
    body = {
        "id": 1,
        "login": "made-up",
        "items": [{"id": 2, "a_note": {"id": 3}}, None],
        **nested,
    }
    data_dir = write_landing_tables(tmp_path, api_responses=[response("thing", body)])
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    options = f"--data-dir {data_dir} --output-dir {tmp_path}/out --rules {tmp_path}/rules.json"

    def run_job(job):
        command = f"{job} {options} --identifier-keys id"
        cli.run(spark, cli.build_parser().parse_args(command.split()))
        return spark.read.parquet(f"{tmp_path}/out/result")

    redacted_row = get_single_row(run_job("redacted_crawl_export"))
    assert redacted_row["body"].startswith(
        '{"login":"made-up","items":[{"id":2},null],"a":[{"a":'
    )
    assert '[{"last":1.5}]' in redacted_row["body"]
    assert [redacted_row[name] for name in redaction.REDACTION_COUNTS] == [2, 0, 1]
    stripped_df = (
        run_job("strip_identifiers")
        .filter("NOT startswith(path, 'a')")
        .orderBy("row_index")
    )
    retained_paths = " ".join(row.path for row in stripped_df.collect())
    assert retained_paths == "login items items[0] items[0].id items[1]"

    rows = [
        (1, 0, "items[7].id", "id", 2),
        (1, 1, "id", "id", 0),
        (1, 2, "login", "login", 0),
    ]
    paths_df = spark.createDataFrame(
        rows, ["repo_id", "row_index", "path", "key", "depth"]
    )
    classified_df = retention.classify_paths(
        paths_df, [Rule(**rule) for rule in rules], ["id"]
    )
    labels = classified_df.orderBy("row_index").select("data_group", "action").collect()
    assert labels == [("wanted", "keep"), ("identifier", "drop"), ("other", "drop")]


def test_taxonomy_features_supports_custom_group_names(spark, tmp_path):
    language_bytes = {"Shell": 1, "C": 3, "c": 4, "Nim": None}
    languages = [
        {"repo_id": 1, "language": name, "bytes": size}
        for name, size in language_bytes.items()
    ]
    tables = dict.fromkeys(TABLE_SCHEMAS, ()) | {
        "repos": [{"repo_id": 1}],
        "repo_languages": languages,
    }
    data_dir = write_landing_tables(tmp_path, **tables)
    output_dir = f"{tmp_path}/out"
    taxonomy = {"infra": ["C", "Shell", "C"], "low `level`.v2": ["C"], "none": []}
    assert sorted(
        features.taxonomy_features(spark, data_dir, output_dir, taxonomy).collect()
    ) == [
        (1, "infra", 2, 0.5),
        (1, "low `level`.v2", 1, 0.375),
        (1, "none", 0, 0.0),
        (1, "other", 2, 0.5),
    ]
    saved_row = get_single_row(spark.read.parquet(f"{output_dir}/features"))
    assert (
        saved_row["infra_ratio"],
        saved_row["compiled_ratio"],
        saved_row["num_tags"],
    ) == (0.5, 0.375, 0)
    assert sorted(spark.read.parquet(f"{output_dir}/unclassified").collect()) == [
        ("Nim", 1, 0),
        ("c", 1, 4),
    ]
    with pytest.raises(ValueError, match="stable_tag_ratio"):
        features.taxonomy_features(spark, data_dir, output_dir, {"stable_tag": ["C"]})


def test_resolve_repo_names_matches_by_id_first_and_never_merges_distinct_ids(
    spark, tmp_path
):
    full_names = [
        " A/New ",
        "a/old",
        "a/new",
        "a/old",
        "b/took-it",
        "É/x",
        "é/x",
        "é/X ",
        "c/quoted",
    ]
    roots = {
        "a/old": {"id": 7, "full_name": "a/new"},
        "a/new": {"id": 7, "full_name": "a/newer"},
        "b/took-it": {"id": 8, "full_name": "a/new"},
        "c/quoted": {"id": "7", "full_name": "a/new"},
    }
    name_rows = [
        {"repo_id": repo_id, "full_name": name}
        for repo_id, name in enumerate(full_names)
    ]
    responses = [response(f"repos/{name}", root) for name, root in roots.items()]
    data_dir = write_landing_tables(
        tmp_path, repo_names=name_rows, api_responses=responses
    )
    assert sorted(
        crawl.resolve_repo_names(spark, data_dir, f"{tmp_path}/out").collect()
    ) == [
        (0, 1, "name", "a/new", 4),
        *[(repo_id, 1, "id", "a/new", 4) for repo_id in (1, 2, 3)],
        (4, 4, "id", "a/new", 1),
        (5, 5, "none", None, 1),
        *[(repo_id, 6, "none", None, 2) for repo_id in (6, 7)],
        (8, 8, "none", None, 1),
    ]
    canonical_rows = [name_rows[repo_id] for repo_id in (1, 4, 5, 6, 8)]
    assert_same_rows(
        read_saved_rows(spark, tmp_path / "out", "repo_names"), canonical_rows
    )


def test_survival_curves_right_censor_active_repos(spark):
    observations = [("01-02", True), ("01-03", None), ("01-04", True), ("01-05", True)]
    repos = [
        {
            "repo_id": repo_id,
            "created_at": parse_utc("2026-01-01"),
            "pushed_at": parse_utc(f"2026-{day}"),
        }
        | {"archived": archived}
        for repo_id, (day, archived) in enumerate(observations)
    ]
    curves_df = survival_curves(make_df(spark, "repos", repos), parse_utc("2026-04-01"))
    curve = curves_df.filter("cohort = 'all'").orderBy("lifetime_days").collect()
    assert [row.num_at_risk for row in curve] == [4, 3, 2, 1]
    assert [row.survival for row in curve] == [0.75, 0.75, 0.375, 0]
    assert curve[2].std_error == pytest.approx(0.375 * (1 / 12 + 1 / 2) ** 0.5)
    assert curve[3].std_error is None
