"""Backfill point-in-time feature snapshots, for training without data leakage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from forgepulse.features.defaults import join_feature_families
from forgepulse.features.deployments import (
    merge_ref_counts,
    features_from_ref_counts,
    count_by_ref,
)
from forgepulse.features.events import (
    merge_type_counts,
    features_from_type_counts,
    count_by_type,
)
from forgepulse.functions import times
from forgepulse.sources.exports import ExportStore

SNAPSHOT_KEYS = ("repo_id", "as_of")


def month_starts(end_date: date, count: int) -> list[date]:
    """Return the first day of each of the `count` months ending with the month of `end_date`."""
    end_month = end_date.year * 12 + end_date.month - 1
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(end_month - count + 1, end_month + 1)
    ]


def build_snapshots(
    repos: DataFrame, events: DataFrame, deployments: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute event and deployment features per repository and `as_of` date on which it existed.

    A snapshot includes the rows received before the start of its date, regardless of event time.
    Each table is scanned once: rows are pre-aggregated, and only the counts are exploded to their
    snapshots.
    """
    if not dates:
        raise ValueError("at least one date is needed")
    dates = sorted(set(dates))
    snapshot_dates = lit(dates)

    # A row is always included in the latest N snapshots, so N alone identifies them.
    num_snapshots = sum(
        (col("received_at") < times.timestamp_literal(day)).cast("int") for day in dates
    )

    def filter_and_count_snapshots(df: DataFrame) -> DataFrame:
        before_cutoff = df.filter(
            col("received_at") < times.timestamp_literal(dates[-1])
        )
        return before_cutoff.withColumn("num_seeing", num_snapshots)

    def explode_to_snapshots(counts: DataFrame) -> DataFrame:
        as_of_dates = F.slice(snapshot_dates, -col("num_seeing"), col("num_seeing"))
        return counts.withColumn("as_of", explode(as_of_dates))

    group_keys = ("repo_id", "num_seeing")
    type_counts = merge_type_counts(
        explode_to_snapshots(
            count_by_type(filter_and_count_snapshots(events), group_keys)
        ),
        SNAPSHOT_KEYS,
    )
    ref_counts = merge_ref_counts(
        explode_to_snapshots(
            count_by_ref(filter_and_count_snapshots(deployments), group_keys)
        ),
        SNAPSHOT_KEYS,
    )
    created_at = col("created_at")
    dates_after_creation = F.filter(
        snapshot_dates,
        lambda day: created_at.isNull() | (created_at < times.utc_midnight(day)),
    )
    return join_feature_families(
        repos.select("repo_id", explode(dates_after_creation).alias("as_of")),
        features_from_type_counts(type_counts, SNAPSHOT_KEYS),
        features_from_ref_counts(
            ref_counts, times.utc_midnight("as_of"), SNAPSHOT_KEYS
        ),
        keys=SNAPSHOT_KEYS,
    )


def save_snapshots(
    snapshots: DataFrame, dates: Sequence[date], folder: str | None
) -> DataFrame:
    """Overwrite only the snapshot partitions for `dates`, and return all saved snapshots."""
    store = ExportStore(snapshots.sparkSession, folder)
    store.replace_partitions(
        "snapshots", snapshots.hint("rebalance", "as_of"), "as_of", dates
    )
    return store.read("snapshots")
