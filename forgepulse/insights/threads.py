"""Issue and pull request lifecycle metrics, reconstructed from events."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    explode,
    lead,
    lit,
    months_between,
    sequence,
    transform,
    when,
)

from forgepulse.features.events import exclude_bots
from forgepulse.functions import times
from forgepulse.functions.columns import named_columns
from forgepulse.functions.json_values import read_members
from forgepulse.operators.lookup import salted_lookup
from forgepulse.operators.ranks import (
    contains_median,
    compute_medians,
    compute_value_ranks,
)
from forgepulse.runtime import evaluate_once, materialize

THREAD_KEYS = ["repo_id", "number"]
STATE_CHANGES = ["opened", "closed", "reopened"]


def issue_responsiveness(events: DataFrame) -> DataFrame:
    """Compute issues opened, issues answered and median hours to first response per repository.

    A response is a comment by a known account that is neither the issue author nor a bot.
    """
    event_types = ["IssuesEvent", "IssueCommentEvent"]
    issue_events = materialize(
        _extract_thread_events(events, event_types, "issue.number")
    )
    open_events = (
        issue_events.filter("type = 'IssuesEvent' AND action = 'opened'")
        .groupBy(*THREAD_KEYS)
        .agg(*named_columns(opening="min(struct(created_at, event_id, actor_id))"))
    )
    comments = exclude_bots(issue_events).filter(
        "type = 'IssueCommentEvent' AND actor_id IS NOT NULL"
    )
    response_times = (
        salted_lookup(
            comments, open_events, THREAD_KEYS, spread_by=["event_id"], how="inner"
        )
        .filter(
            "created_at >= opening.created_at AND NOT (actor_id <=> opening.actor_id)"
        )
        .groupBy(*THREAD_KEYS)
        .agg(
            F.min(times.micros_between("opening.created_at", "created_at")).alias(
                "wait"
            )
        )
    )
    issues = materialize(
        open_events.select(*THREAD_KEYS).join(response_times, THREAD_KEYS, "left")
    )
    counts = issues.groupBy("repo_id").agg(
        *named_columns(num_issues="count(*)", num_answered="count(wait)")
    )
    return counts.join(
        _median_hours(issues, "median_response_hours"), "repo_id", "left"
    )


def pull_request_outcomes(events: DataFrame) -> DataFrame:
    """Compute merged, rejected and open pull requests and median hours to merge per repository.

    Only pull requests with an `opened` event are counted. The latest event determines the outcome.
    """
    time_to_merge = when(
        col("merged"), times.micros_between("opened_at", "last_at")
    ).alias("wait")
    pull_requests = materialize(
        _summarize_pull_requests(events).select("repo_id", "closed", time_to_merge)
    )
    counts = pull_requests.groupBy("repo_id").agg(
        *named_columns(
            num_merged="count(wait)",
            num_rejected="count_if(closed) - count(wait)",
            num_open="count_if(NOT closed)",
            merge_ratio="try_divide(count(wait), count_if(closed))",
        )
    )
    return counts.join(
        _median_hours(pull_requests, "median_merge_hours"), "repo_id", "left"
    )


def review_coverage(events: DataFrame) -> DataFrame:
    """Compute review coverage of merged pull requests and the top reviewer's share per repository.

    A review counts, regardless of its verdict, if it was submitted between opening and merge by a
    known account that is neither the author nor a bot.
    """
    merged_prs = materialize(_summarize_pull_requests(events).filter("merged"))
    reviews = _extract_thread_events(
        events, ["PullRequestReviewEvent"], "pull_request.number"
    )
    reviews = materialize(exclude_bots(reviews).filter("actor_id IS NOT NULL"))
    pr_reviewers = materialize(
        salted_lookup(
            reviews, merged_prs, THREAD_KEYS, spread_by=["event_id"], how="inner"
        )
        .filter(
            "created_at BETWEEN opened_at AND last_at AND NOT (actor_id <=> author)"
        )
        .select(*THREAD_KEYS, "actor_id")
        .distinct()
    )
    reviewed_counts = pr_reviewers.groupBy("repo_id").agg(
        *named_columns(n="count(DISTINCT number)")
    )
    reviewer_loads = (
        pr_reviewers.groupBy("repo_id", "actor_id").count().groupBy("repo_id")
    )
    return (
        merged_prs.groupBy("repo_id")
        .agg(*named_columns(num_merged="count(*)"))
        .join(reviewed_counts, "repo_id", "left")
        .join(
            reviewer_loads.agg(*named_columns(people="count(*)", most="max(count)")),
            "repo_id",
            "left",
        )
        .select(
            "repo_id",
            "num_merged",
            *named_columns(
                num_reviewed="coalesce(n, 0)",
                num_reviewers="coalesce(people, 0)",
                review_ratio="coalesce(n, 0) / num_merged",
                top_reviewer_share="most / n",
            ),
        )
    )


def issue_backlog(events: DataFrame, as_of: datetime) -> DataFrame:
    """Count new issues and issues open at month end, per repository and month before `as_of`.

    Months start at the first opened issue and include those with no activity. An issue counts from
    its first `opened` event and is open unless its latest event closed it. `median_age_days` covers
    open issues only.
    """
    issue_events = _extract_thread_events(events, ["IssuesEvent"], "issue.number")
    issue_events = issue_events.filter(col("action").isin(STATE_CHANGES))
    issue_events = issue_events.filter(
        col("created_at") < times.timestamp_literal(as_of)
    )
    monthly_states = issue_events.groupBy(
        *THREAD_KEYS, times.utc_month("created_at").alias("month")
    ).agg(
        *named_columns(
            opened_at="min(created_at) FILTER (WHERE action = 'opened')",
            state="max(struct(created_at, event_id, action)).action",
        )
    )
    # Each window partition holds one issue, so its size is bounded by the number of months.
    issue_window = Window.partitionBy(*THREAD_KEYS)
    last_month = times.utc_month(
        times.timestamp_literal(as_of - timedelta(microseconds=1))
    )
    until = coalesce(
        add_months(lead("month").over(issue_window.orderBy("month")), -1), last_month
    )
    intervals = monthly_states.select(
        "*", *named_columns(start=F.min("opened_at").over(issue_window), until=until)
    )
    intervals = materialize(intervals.filter(col("month") >= times.utc_month("start")))

    month_keys = ["repo_id", "month_start"]
    month_end = times.utc_midnight(add_months("month_start", 1))
    open_issues = _explode_months(intervals.filter("state <> 'closed'"), col("until"))
    age_ranks = compute_value_ranks(
        open_issues.withColumn("age", times.micros_between("start", month_end)),
        month_keys,
        "age",
    )
    median_age = (
        avg(when(contains_median("n_before", "n", "n_total"), col("age"))) / times.DAY
    )
    backlog = age_ranks.groupBy(*month_keys).agg(
        *named_columns(num_open="sum(n)", median_age_days=median_age)
    )
    new_issues = intervals.filter("opened_at = start").groupBy(
        "repo_id", col("month").alias("month_start")
    )
    date_spine = _explode_months(
        intervals.groupBy("repo_id").agg(*named_columns(month="min(month)")), last_month
    )
    return (
        date_spine.select(*month_keys)
        .join(new_issues.agg(*named_columns(num_new="count(*)")), month_keys, "left")
        .join(backlog, month_keys, "left")
        .fillna(0, ["num_new", "num_open"])
    )


def _explode_months(df: DataFrame, last_month: Column) -> DataFrame:
    """Repeat each row for every `month_start` from its `month` through `last_month`."""
    offsets = sequence(lit(0), months_between(last_month, "month").cast("int"))
    months = transform(offsets, lambda offset: add_months("month", offset))
    return df.withColumn("month_start", explode(months))


def _summarize_pull_requests(events: DataFrame) -> DataFrame:
    """Return the open time, author and latest state of each pull request with an `opened` event."""
    merged_field = ("pull_request.merged", "boolean")
    first_open_event = (
        "min(struct(created_at, event_id, actor_id)) FILTER (WHERE action = 'opened')"
    )
    return (
        _extract_thread_events(
            events, ["PullRequestEvent"], "number", merged=merged_field
        )
        .filter(col("action").isin(STATE_CHANGES))
        .groupBy(*THREAD_KEYS)
        .agg(
            *named_columns(
                opening=first_open_event,
                latest="max(struct(created_at, event_id, action, merged))",
            )
        )
        .filter("opening IS NOT NULL")
        .select(
            *THREAD_KEYS,
            *named_columns(
                opened_at="opening.created_at",
                author="opening.actor_id",
                last_at="latest.created_at",
                closed="latest.action = 'closed'",
                merged="latest.action = 'closed' AND latest.merged",
            ),
        )
    )


def _extract_thread_events(
    events: DataFrame,
    event_types: list[str],
    number_path: str,
    **extra_fields: tuple[str, str]
) -> DataFrame:
    """Parse `number`, `action` and `extra_fields` from the payloads of the given event types.

    Events without a timestamp or a `number` are dropped. The number may have any number of digits.
    """
    matching_events = events.filter(
        col("type").isin(event_types) & col("created_at").isNotNull()
    )
    parsed_payload = read_members(
        col("payload"),
        number=(number_path, "digits"),
        action=("action", "string"),
        **extra_fields,
    )
    output_cols = [
        "repo_id",
        "event_id",
        "type",
        "actor_id",
        "actor_login",
        "created_at",
        "content.*",
    ]
    return (
        evaluate_once(matching_events, content=parsed_payload)
        .select(*output_cols)
        .filter("number IS NOT NULL")
    )


def _median_hours(threads: DataFrame, name: str) -> DataFrame:
    medians = compute_medians(threads, ["repo_id"], "wait")
    return medians.select("repo_id", (col("median") / times.HOUR).alias(name))
