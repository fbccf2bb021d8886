"""Report tests on small synthetic datasets with hand-computed expected values."""

import json
from datetime import date
from itertools import count

import pytest

from forgepulse.features.contributors import contributor_features
from forgepulse.features.defaults import join_feature_families
from forgepulse.features.root import popularity_features
from forgepulse.insights import (
    activity,
    community,
    portfolio,
    releases,
    reliability,
    screening,
    threads,
)
from forgepulse.plans import insights, streams
from forgepulse.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    parse_utc,
    make_df,
    write_landing_tables,
    get_single_row,
    collect_rows,
)

HUGE_INT = 10**19 + 1


@pytest.fixture
def event():
    """Return a factory for repository 1 events in 2026, with increasing event IDs."""
    event_ids = count(100)

    def make_event(event_type, time, actor_id=None, actor_login=None, **payload):
        return {
            "event_id": str(next(event_ids)),
            "repo_id": 1,
            "type": event_type and f"{event_type}Event",
            "created_at": time and parse_utc(f"2026-{time}"),
            "actor_id": actor_id,
            "actor_login": actor_login,
            "payload": json.dumps(payload),
        }

    return make_event


def table(spark, name, columns, *rows):
    return make_df(
        spark, name, [{"repo_id": 1, **dict(zip(columns.split(), row))} for row in rows]
    )


def make_contributors_df(spark, *rows):
    return table(
        spark, "repo_contributors", "contributor_id contributions type repo_id", *rows
    )


def sorted_tuples(df):
    return sorted(tuple(row.values()) for row in collect_rows(df))


def test_total_contributions_is_null_on_bigint_overflow(spark):
    family = contributor_features(make_contributors_df(spark, (1, 2**62), (2, 2**62)))
    features = join_feature_families(spark.range(1, 3).toDF("repo_id"), family)
    assert dict(features.select("repo_id", "total_contributions").collect()) == {
        1: None,
        2: 0,
    }


def test_bus_factor_at_exact_50_and_80_percent_thresholds(spark):
    users = [(1, 5), (1, 4), (2, 3), (3, 1), (4, 1), (5, 0), (None, 50)]
    contributors = make_contributors_df(
        spark, *[(*user, "User") for user in users], (9, 99, "Bot")
    )
    assert sorted_tuples(community.bus_factor(contributors)) == [(1, 4, 10, 1, 2)]


def test_maintainer_absence(spark, event):
    commits = [(1, 4, "User", 1), (2, 4, "User", 1), (3, 2, "User", 1)]
    contributors = make_contributors_df(
        spark, *commits, (2, 1, "User", 2), (2, 1, "User", 3)
    )
    events = [
        event("Watch", "02-01", 1),
        event(None, "02-01", 1),
        event("Push", "01-01", 2),
    ]
    events = make_df(spark, "repo_events", [*events, event("Push", "04-01", 3)])
    failures = table(
        spark, "endpoint_failures", "repo_id endpoint", (2, "tags"), (3, "events")
    )
    period = parse_utc("2026-01-01"), parse_utc("2026-04-01")
    assert sorted_tuples(
        community.maintainer_absence(contributors, events, failures, *period)
    ) == [
        (1, 3, 2, 0.6, False),
        (2, 1, 1, 1.0, True),
        (3, 1, None, None, None),
    ]


def test_issue_responsiveness(spark, event):
    def make_comment(number, time, *actor):
        return event("IssueComment", time, *actor, issue={"number": number})

    issue_numbers = (1, HUGE_INT, HUGE_INT + 1, 2.0, "3")
    events = [
        event("Issues", "01-02", 7, action="opened", issue={"number": n})
        for n in issue_numbers
    ]
    events += [
        make_comment(1, "01-01", 8),
        make_comment(1, "01-02", 7),
        make_comment(1, "01-02", 9, "x[bot]"),
    ]
    events += [
        make_comment(1, "01-02"),
        make_comment(1, "01-02T03:00", 8),
        make_comment(HUGE_INT, "01-02", 8),
    ]
    result = threads.issue_responsiveness(make_df(spark, "repo_events", events * 2))
    assert sorted_tuples(result) == [(1, 3, 2, 1.5)]


def test_issue_backlog(spark, event):
    transitions = [
        (1, "opened", "01-30"),
        (1, "closed", "02-01"),
        (1, "reopened", "04-30"),
    ]
    transitions += [
        (HUGE_INT, "opened", "01-28"),
        (HUGE_INT, "closed", "01-31"),
        (HUGE_INT, "reopened", "01-31"),
    ]
    transitions += [
        (HUGE_INT, "closed", "03-01"),
        (3, "reopened", "01-01"),
        (4, "opened", "05-01"),
    ]
    events = [
        event("Issues", time, action=action, issue={"number": n})
        for n, action, time in transitions
    ]
    result = threads.issue_backlog(
        make_df(spark, "repo_events", events * 2), parse_utc("2026-05-01")
    )
    assert sorted_tuples(result) == [
        (1, date(2026, 1, 1), 2, 2, 3.0),
        (1, date(2026, 2, 1), 0, 1, 32.0),
        (1, date(2026, 3, 1), 0, 0, None),
        (1, date(2026, 4, 1), 0, 1, 91.0),
    ]


def test_pull_request_outcomes_and_review_coverage(spark, event):
    def pr_event(number, action, time, merged=None):
        payload = {
            "action": action,
            "number": number,
            "pull_request": {"merged": merged},
        }
        return event("PullRequest", time, 7, **payload)

    def review_event(number, time, *actor):
        return event("PullRequestReview", time, *actor, pull_request={"number": number})

    events = [pr_event(number, "opened", "01-02") for number in (1, 2, 3, 4, HUGE_INT)]
    events += [
        pr_event(1, "closed", "01-03", True),
        pr_event(2, "closed", "01-04", True),
    ]
    events += [
        pr_event(HUGE_INT, "closed", "01-09", True),
        pr_event(3, "closed", "01-03", "true"),
    ]
    events += [pr_event(4, "closed", "01-03", True), pr_event(4, "reopened", "01-03")]
    events += [
        pr_event(5, "closed", "01-03", True),
        review_event(5, "01-02", 8),
        review_event(3, "01-02", 8),
    ]
    events += [
        review_event(1, "01-02", 8),
        review_event(1, "01-03", 9),
        review_event(HUGE_INT, "01-05", 8),
    ]
    events += [
        review_event(2, "01-03", 7),
        review_event(2, "01-03", 6, "x[bot]"),
        review_event(2, "01-05", 8),
    ]
    events = make_df(spark, "repo_events", events * 2)
    assert sorted_tuples(threads.pull_request_outcomes(events)) == [
        (1, 3, 1, 1, 0.75, 48.0)
    ]
    assert sorted_tuples(threads.review_coverage(events)) == [(1, 3, 2, 2, 2 / 3, 1.0)]


def test_deployment_cadence(spark):
    hour_by_id = {1: 0, 2: 1, 3: 9, 4: 9}
    rows = [
        (n, f"ref{n}", parse_utc(f"2026-01-01T0{hour}:00"))
        for n, hour in hour_by_id.items()
    ]
    columns = "deployment_id ref created_at"
    deployments = table(
        spark, "repo_deployments", columns, *rows, rows[0], (5, "undated", None)
    )
    assert sorted_tuples(releases.deployment_cadence(deployments)) == [
        (1, "(none)", 4, parse_utc("2026-01-01T09:00"), "ref4", 1.0, 8.0)
    ]


def test_deployed_tag_check(spark):
    refs = list(
        enumerate(["v1.0.0", "v2.0.0-rc.1", "fix/v3.0.0", "stable", "main", None])
    )
    deployments = table(spark, "repo_deployments", "deployment_id ref", *refs, refs[0])
    tags = enumerate(["v1.0.0", "v1.0.0", "v2.0.0-rc.1", "stable", None])
    result = releases.check_deployed_tags(
        deployments, table(spark, "repo_tags", "pos name", *tags)
    )
    assert sorted_tuples(result) == [(1, 6, 3, 3, 1, 1, 1)]


def test_highest_release_compares_versions_numerically(spark):
    tags = enumerate(["v2.0.0-rc.1", "v1.9.0", "1.10.0", "v1.10.0", None])
    result = releases.get_highest_release(table(spark, "repo_tags", "pos name", *tags))
    assert sorted_tuples(result) == [(1, "1.10.0", 2, 1, 10, 0, False)]


def test_weekly_activity_includes_weeks_without_events(spark, event):
    events = [
        event("Push", "01-05", 1),
        event("Push", "01-11T23:59", 1),
        event("Push", "01-19"),
    ]
    events = make_df(
        spark, "repo_events", [*events, events[0], event("Push", "01-26", 2)]
    )
    assert sorted_tuples(
        activity.weekly_activity_trend(events, parse_utc("2026-01-26"))
    ) == [
        (1, date(2026, 1, 5), 2, 1, 2.0, 0),
        (1, date(2026, 1, 12), 0, 0, 1.0, 1),
        (1, date(2026, 1, 19), 1, 0, 1.0, 0),
    ]


def test_participant_retention(spark, event):
    pushes = [
        ("01-31", 1),
        ("02-01", 1),
        ("02-02", 1),
        ("01-01", 2),
        ("03-01", 2),
        ("03-01", 3),
    ]
    events = [event("Push", *push) for push in pushes]
    events += [event("Watch", "02-01", 2), event("Push", "02-01", 4, "x[bot]")]
    assert sorted_tuples(
        activity.participant_retention(make_df(spark, "repo_events", events))
    ) == [
        (1, date(2026, 1, 1), 2, 2, 0, 0),
        (1, date(2026, 2, 1), 1, 0, 1, 0),
        (1, date(2026, 3, 1), 2, 1, 0, 1),
    ]


def test_language_totals_and_peer_percentiles(spark):
    sizes = [
        (1, "C", 30),
        (1, "Go", 10),
        (2, "C", 5),
        (2, "Go", 5),
        (3, "C", 50),
        (4, "Go", 0),
    ]
    languages = table(spark, "repo_languages", "repo_id language bytes", *sizes)
    assert sorted_tuples(portfolio.language_totals(languages)) == [
        ("C", 3, 3, 85, 0.85, 0.75),
        ("Go", 2, 0, 15, 0.15, 0.375),
    ]
    columns = ["repo_id", *portfolio.PEER_PERCENTILES.values()]
    rows = [(1, 5, 1, None, 9), (2, 5, 2, 1, 8), (3, 9, 3, 2, 7), (4, 0, 0, 0, None)]
    assert sorted_tuples(
        portfolio.peer_percentiles(spark.createDataFrame(rows, columns), languages)
    ) == [
        (1, "C", 2 / 3, 1 / 3, None, 1.0),
        (2, "C", 2 / 3, 2 / 3, 0.5, 2 / 3),
        (3, "C", 1.0, 1.0, 1.0, 1 / 3),
        (4, "(none)", 1.0, 1.0, 1.0, None),
    ]


def test_owner_rollup_and_governance(spark, event):
    owner = {"login": "made-up", "type": "User"}
    rows = [
        (1, owner, 4, True, {"key": "mit"}),
        (2, owner, 4, False),
        (3, owner, 1, None),
    ]
    repos = table(
        spark, "repos", "repo_id owner stargazers_count archived license", *rows
    )
    contributors = make_contributors_df(
        spark, (1, 1, "User", 1), (1, 1, "User", 2), (None, 1, "User", 2)
    )
    events = make_df(spark, "repo_events", [event("Push", None)] * 2)
    rollup = portfolio.owner_rollup(repos, contributors, events)
    assert sorted_tuples(rollup) == [("made-up", 3, 1, 9, 1, None, 1, 1)]
    summary = portfolio.governance_summary(repos).filter("owner_type = '(all)'")
    assert sorted_tuples(
        summary.select("license_key", "num_repos", "archived_ratio", "median_stars")
    ) == [
        ("(all)", 3, 0.5, 4.0),
        ("(none)", 2, 0.0, 2.5),
        ("mit", 1, 1.0, 4.0),
    ]


def test_rank_correlation_averages_ties(spark):
    rows = [(1, 1, 10), (2, 2, 30), (3, 900, 30), (4, None, 0)]
    features = spark.createDataFrame(rows, "repo_id long, a long, b long")
    *_, correlation = get_single_row(
        screening.feature_correlations(features, ["a", "b"])
    ).values()
    assert correlation == pytest.approx(3**0.5 / 2)


def test_feature_stability(spark):
    rows = [(1, 1, 2), (1, 2, 2), (2, 1, 4), (2, 2, 8), (3, 1, None), (3, 2, 5)]
    snapshots = spark.createDataFrame(rows, "repo_id long, month int, num_events long")
    snapshots = snapshots.selectExpr(
        "repo_id", "make_date(2026, month, 1) AS as_of", "num_events"
    )
    assert sorted_tuples(reliability.feature_stability(snapshots)) == [
        ("num_events", date(2026, 2, 1), 2, 1, 3.0, 5.0, 2.0, 1.0)
    ]


def test_streaming_daily_activity_and_lead_times_at_window_boundaries(
    spark, event, tmp_path
):
    push = event("Push", "01-01T23:59:59", head="abc")
    times = ["01-01T23:59:58", "01-01T23:59:59", "01-02T23:59:59", "01-03"]
    deployments = [
        {
            "deployment_id": deployment_id,
            "repo_id": 1,
            "sha": "abc",
            "created_at": parse_utc(f"2026-{time}"),
        }
        for deployment_id, time in enumerate(times)
    ]
    events = [
        push,
        push,
        event("Push", "01-02", head="ABC"),
        event("Push", None, head="abc"),
    ]
    data_dir = write_landing_tables(
        tmp_path, repo_events=events, repo_deployments=deployments * 2
    )
    matches = streams.stream_push_to_deploy(spark, data_dir)
    assert sorted_tuples(matches) == [(1, "100", 1, 0), (2, "100", 1, 86_400)]
    daily_counts = streams.stream_daily_activity(spark, data_dir).select(
        "event_date", "num_events"
    )
    assert sorted_tuples(daily_counts) == [(date(2026, 1, 1), 1), (date(2026, 1, 2), 1)]


@pytest.fixture
def four_repos():
    values = [
        (0, 3, True, "2020-01-01"),
        (4, 6, False, "2025-04-01"),
        (4, 1, True, "2020-01-01"),
    ]
    values.append((8, None, False, "2025-04-01T00:00:01"))
    return [
        {
            "repo_id": repo_id,
            "stargazers_count": stars,
            "subscribers_count": subscribers,
        }
        | {"archived": archived, "pushed_at": parse_utc(pushed_at)}
        for repo_id, (stars, subscribers, archived, pushed_at) in enumerate(values)
    ]


def test_subscribers_to_stars_ratio_requires_both_counts_and_can_exceed_one(
    spark, four_repos
):
    rows = collect_rows(
        popularity_features(make_df(spark, "repos", four_repos)).orderBy("repo_id")
    )
    assert [row["subscribers_to_stars_ratio"] for row in rows] == [
        None,
        1.5,
        0.25,
        None,
    ]


def test_feature_profile_indicator_screening_and_neglected_repos(
    spark, four_repos, tmp_path
):
    data_dir = write_landing_tables(
        tmp_path, **dict.fromkeys(TABLE_SCHEMAS, ()) | {"repos": four_repos}
    )
    profile = insights.feature_profile(spark, data_dir).filter(
        "feature = 'subscribers_count'"
    )
    assert profile.first()[1:] == pytest.approx((3, 1, 1, 6, 10 / 3, (19 / 3) ** 0.5))

    # Of the four (archived, active) pairs, one is tied and in three the active repo has more stars.
    stars = insights.indicator_screening(spark, data_dir).filter(
        "feature = 'stargazers_count'"
    )
    assert stars.first()[1:] == (2, 2, 2.0, 6.0, 0.125)

    # The most-starred repo is excluded: its last push is one second short of a year old.
    neglected = insights.neglected_popular_repos(spark, data_dir)
    assert neglected.select("repo_id", "place").collect() == [(1, 1)]
