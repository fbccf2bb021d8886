"""Tests for reports with no plain SQL equivalent: graph algorithms, approximations and what-if analyses."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from forgepulse.plans import features, insights
from forgepulse.sources.schemas import TABLE_SCHEMAS
from tests.slow_graphs import reference_components, reference_pagerank
from tests.support import (
    assert_same_rows,
    parse_utc,
    write_landing_tables,
    load,
    collect_rows,
    run_reference_sql,
)


def read_user_contributors(data_dir):
    rows = load(data_dir, "repo_contributors")
    return [
        row
        for row in rows
        if row["type"] == "User" and row["contributor_id"] is not None
    ]


def test_contributor_components(spark, data_dir):
    repos_by_contributor = defaultdict(list)
    for row in read_user_contributors(data_dir):
        repos_by_contributor[row["contributor_id"]].append(row["repo_id"])
    edges = [
        pair
        for repo_ids in repos_by_contributor.values()
        for pair in pairwise(repo_ids)
    ]
    all_repo_ids = {row["repo_id"] for row in load(data_dir, "repo_contributors")}
    expected = [
        {
            "repo_id": repo_id,
            "component_id": min(component),
            "component_size": len(component),
        }
        for component in reference_components(all_repo_ids, edges)
        for repo_id in component
    ]
    assert_same_rows(insights.contributor_components(spark, data_dir), expected)


def test_repo_influence(spark, data_dir):
    contributors = [
        row for row in read_user_contributors(data_dir) if row["contributions"]
    ]
    contributors.sort(key=lambda row: row["contributions"])
    weights = {
        (row["repo_id"], row["contributor_id"]): row["contributions"]
        for row in contributors
    }
    expected = reference_pagerank(weights, iterations=20, damping=0.85)
    actual = dict(insights.repo_influence(spark, data_dir).collect())
    assert actual == pytest.approx(expected, rel=1e-11)
    assert sum(actual.values()) == pytest.approx(1)


def test_approx_active_accounts_are_close_to_exact_counts(spark, data_dir):
    accounts_by_repo = defaultdict(lambda: defaultdict(set))
    for event in load(data_dir, "repo_events"):
        if event["actor_id"] is not None and event["created_at"]:
            month_start = event["created_at"].date().replace(day=1)
            accounts_by_repo[event["repo_id"]][month_start].add(event["actor_id"])
    rows = collect_rows(insights.approx_active_accounts(spark, data_dir))
    assert len(rows) == sum(map(len, accounts_by_repo.values()))
    for row in rows:
        accounts_by_month = accounts_by_repo[row["repo_id"]]
        accounts_to_date = set().union(
            *(
                accounts_by_month[month]
                for month in accounts_by_month
                if month <= row["month_start"]
            )
        )
        assert row["monthly_accounts"] == pytest.approx(
            len(accounts_by_month[row["month_start"]]), rel=0.05
        )
        assert row["accounts_to_date"] == pytest.approx(len(accounts_to_date), rel=0.05)


def test_approx_feature_quantiles_have_bounded_rank_error(spark, data_dir):
    table = features.repo_feature_table(spark, data_dir).toArrow()
    rows = collect_rows(insights.approx_feature_quantiles(spark, data_dir))
    numeric_columns = [
        f.name for f in table.schema if str(f.type) in ("int32", "int64", "double")
    ]
    assert sorted(row["feature"] for row in rows) == sorted(numeric_columns[1:] * 6)
    for row in rows:
        values = np.sort(table[row["feature"]].drop_null().to_numpy())
        ranks = (
            np.flatnonzero(np.isclose(values, row["estimate"], rtol=1e-12, atol=1e-15))
            + 1
        )
        assert row["num_values"] == len(values)
        target_rank = len(values) * row["percent"] / 100
        assert np.abs(ranks - target_rank).min() <= 0.002 * len(values) + 1


def test_first_page_bias_matches_manually_truncated_archive(
    spark, tricky_dir, tmp_path
):
    min_timestamp = parse_utc("1900-01-01")
    sort_keys = {
        "repo_contributors": lambda row: row["contributions"] or 0,
        "repo_tags": lambda row: -row["pos"],
        "repo_events": lambda row: (
            row["created_at"] or min_timestamp,
            row["event_id"],
        ),
        "repo_deployments": lambda row: (
            row["created_at"] or min_timestamp,
            row["deployment_id"],
        ),
    }
    for table in TABLE_SCHEMAS.keys() - sort_keys.keys():
        write_landing_tables(tmp_path, **{table: load(tricky_dir, table)})
    for table, sort_key in sort_keys.items():
        rows_by_repo = defaultdict(list)
        for row in sorted(load(tricky_dir, table), key=sort_key, reverse=True):
            rows_by_repo[row["repo_id"]].append(row)
        write_landing_tables(
            tmp_path,
            **{
                table: [
                    row for repo_rows in rows_by_repo.values() for row in repo_rows[:4]
                ]
            }
        )
    full_pdf, truncated_pdf = (
        run_reference_sql("repo_feature_table", input_dir)
        .to_pandas()
        .set_index("repo_id")
        .sort_index()
        for input_dir in (tricky_dir, str(tmp_path))
    )

    rows = collect_rows(insights.first_page_bias(spark, tricky_dir, page_size=4))
    assert len(rows) == 64
    for row in rows:
        before = full_pdf[row["feature"]].astype(float)
        after = truncated_pdf[row["feature"]].astype(float)
        change = (after - before).dropna()
        assert (row["num_repos"], row["num_changed"]) == (
            len(change),
            (change.abs() > 1e-9).sum(),
        )
        assert row["mean_after"] - row["mean_before"] == pytest.approx(change.mean())
        assert row["mean_absolute_change"] == pytest.approx(change.abs().mean())
        if before.nunique() > 1 and after.nunique() > 1:
            assert row["correlation"] == pytest.approx(before.corr(after))
        else:
            assert row["correlation"] is None
