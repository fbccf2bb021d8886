"""Repository activity trends, participant retention and active account counts over time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
)

from forgepulse.features.events import ATTENTION_TYPES, exclude_bots
from forgepulse.functions import times
from forgepulse.functions.columns import named_columns

TREND_WEEKS = 4

# 2^14 registers give a standard error under 1%, and near-exact results at low cardinality.
HLL_PRECISION = 14


def weekly_activity_trend(events: DataFrame, as_of: datetime) -> DataFrame:
    """Count distinct events and accounts per repository and week, from its first event to `as_of`.

    Inactive weeks are zero-filled. Windows run over weekly aggregates, so partition size is
    bounded by the number of weeks.
    """
    last_week = times.utc_week(
        times.timestamp_literal(as_of - timedelta(microseconds=1))
    )
    active_weeks = (
        events.filter(col("created_at") < times.timestamp_literal(as_of))
        .groupBy(
            "repo_id", times.utc_week("created_at").alias("active_week"), "actor_id"
        )
        .agg(*named_columns(n="count(DISTINCT event_id)"))
        .groupBy("repo_id", "active_week")
        .agg(*named_columns(events="sum(n)", accounts="count(actor_id)"))
    )
    repo_window = Window.partitionBy("repo_id")
    next_active_week = lead("active_week").over(repo_window.orderBy("active_week"))
    week_offsets = expr("sequence(0, int(datediff(until, active_week) / 7))")
    all_weeks = (
        active_weeks.withColumn(
            "until", coalesce(date_sub(next_active_week, 7), last_week)
        )
        .withColumn("silent_weeks", explode(week_offsets))
        .select(
            "repo_id",
            *named_columns(
                week_start="date_add(active_week, 7 * silent_weeks)",
                num_events="if(silent_weeks = 0, events, 0)",
                num_accounts="if(silent_weeks = 0, accounts, 0)",
            ),
            "silent_weeks",
        )
    )
    rolling_window = repo_window.orderBy("week_start").rowsBetween(1 - TREND_WEEKS, 0)
    moving_average = avg("num_events").over(rolling_window).alias("moving_average")
    return all_weeks.select(
        "repo_id",
        "week_start",
        "num_events",
        "num_accounts",
        moving_average,
        "silent_weeks",
    )


def participant_retention(events: DataFrame) -> DataFrame:
    """Count new, retained and returning participants per repository and month.

    Watch events, fork events and bot activity do not count as participation.
    """
    participation_events = exclude_bots(events).filter(
        ~col("type").isin(*ATTENTION_TYPES)
    )
    account_months = _select_account_months(participation_events).distinct()
    previous_month = lag("month_start").over(
        Window.partitionBy("repo_id", "actor_id").orderBy("month_start")
    )
    return (
        account_months.withColumn("previous", previous_month)
        .groupBy("repo_id", "month_start")
        .agg(
            *named_columns(
                num_active="count(*)",
                num_new="count_if(previous IS NULL)",
                num_retained="count_if(add_months(previous, 1) = month_start)",
                num_returned="count_if(add_months(previous, 1) < month_start)",
            )
        )
    )


def approx_active_accounts(events: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct accounts per repository.

    The cumulative count merges monthly HyperLogLog sketches, which avoids shuffling account IDs.
    """
    sketches = (
        _select_account_months(events)
        .groupBy("repo_id", "month_start")
        .agg(hll_sketch_agg("actor_id", HLL_PRECISION).alias("sketch"))
    )
    running_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("repo_id").orderBy("month_start")
    )
    return sketches.select(
        "repo_id",
        "month_start",
        *named_columns(
            monthly_accounts=hll_sketch_estimate("sketch"),
            accounts_to_date=hll_sketch_estimate(running_sketch),
        ),
    )


def _select_account_months(events: DataFrame) -> DataFrame:
    valid_events = events.filter("actor_id IS NOT NULL AND created_at IS NOT NULL")
    return valid_events.select(
        "repo_id", "actor_id", times.utc_month("created_at").alias("month_start")
    )
