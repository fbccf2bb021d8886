"""Event features: the volume, type distribution and rate of a repository's activity.

Events are first aggregated to counts per type. These counts are additive, so the batch job, the
monthly backfill and the streaming job all share the same feature definitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from forgepulse.functions import times
from forgepulse.functions.columns import named_columns

# Event types that get a ratio feature, and the subset that also gets a presence flag.
RATIO_TYPES = (
    "IssuesEvent",
    "IssueCommentEvent",
    "PullRequestEvent",
    "PushEvent",
    "WatchEvent",
    "ForkEvent",
)
FLAG_TYPES = ("IssuesEvent", "PullRequestEvent", "IssueCommentEvent")

# Event types that indicate development activity, and those that only indicate external interest.
WORK_TYPES = ("PushEvent", "PullRequestEvent")
ATTENTION_TYPES = ("WatchEvent", "ForkEvent")

_NON_NULL_TYPE_FILTER = "FILTER (WHERE type IS NOT NULL)"
_SPAN_MICROS = "(unix_micros(max(last_at)) - unix_micros(min(first_at)))"

# SQL aggregate expressions over the output of `count_by_type`.
EVENT_FEATURES = {
    "num_events": "sum(n)",
    "num_unique_event_types": "count(type)",
    **{
        f"{name}_ratio": f"sum(if(type = '{name}', n, 0)) / sum(n)"
        for name in RATIO_TYPES
    },
    "dominant_event_type": f"min_by(type, struct(-n, type)) {_NON_NULL_TYPE_FILTER}",
    "dominant_event_ratio": f"max(n) {_NON_NULL_TYPE_FILTER} / sum(n)",
    # -sum(p ln p) with p = n / N, rearranged so that the total N need not be precomputed.
    "event_type_entropy": f"(sum(n) {_NON_NULL_TYPE_FILTER} * ln(sum(n)) - sum(n * ln(n)) {_NON_NULL_TYPE_FILTER}) / sum(n)",
    **{f"has_{name}": f"max(if(type = '{name}', 1, 0))" for name in FLAG_TYPES},
    "recent_event_density": f"{_SPAN_MICROS} / {times.SECOND} / sum(n)",
    "events_per_day": f"try_divide(sum(n), {_SPAN_MICROS} / {times.DAY})",
}


def count_by_type(events: DataFrame, keys: Sequence[str] = ("repo_id",)) -> DataFrame:
    """Return the row count `n` and the `first_at` and `last_at` timestamps for each key and type."""
    return events.groupBy(*keys, "type").agg(
        *named_columns(
            n="count(*)", first_at="min(created_at)", last_at="max(created_at)"
        )
    )


def merge_type_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates from `count_by_type` by key and type."""
    return counts.groupBy(*keys, "type").agg(
        *named_columns(n="sum(n)", first_at="min(first_at)", last_at="max(last_at)")
    )


def features_from_type_counts(
    counts: DataFrame, keys: Sequence[str] = ("repo_id",)
) -> DataFrame:
    """Compute event features per key.

    Events with a null type count toward the total, but null is not treated as a distinct type.
    `recent_event_density` is seconds per event, so it falls as activity rises, unlike
    `events_per_day`.
    """
    return counts.groupBy(*keys).agg(*named_columns(**EVENT_FEATURES))


def event_features(events: DataFrame) -> DataFrame:
    """Return one feature row per repository with events. The input is not deduplicated."""
    return features_from_type_counts(count_by_type(events))


def exclude_bots(events: DataFrame) -> DataFrame:
    """Filter out events from bot accounts. Events with a null login are kept."""
    return events.filter(~coalesce(col("actor_login").endswith("[bot]"), lit(False)))
