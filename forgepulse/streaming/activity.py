"""Streaming pipelines for events and deployments."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, trunc, when

from forgepulse.features.events import features_from_type_counts
from forgepulse.functions import times, versions
from forgepulse.functions.columns import named_columns
from forgepulse.functions.json_values import is_json, read_members
from forgepulse.runtime import evaluate_once
from forgepulse.streaming.counts import TIMESTAMP_EXPRS, partial_counts, running_counts
from forgepulse.streaming.feed import (
    NUM_PARTITIONS,
    AppendTable,
    StreamingPipeline,
    UpsertTable,
    repo_partition_id,
)

MAX_LEAD = 24 * times.HOUR
NUM_SALTS = 3
CORES_PER_DAY_FILE = 8


def event_ingest(events_df: DataFrame, folder: str | None) -> StreamingPipeline:
    """Deduplicate events into `events`, partitioned by day, or `quarantine` with a `reason`."""
    reason = (
        when(col("type").isNull(), "no_type")
        .when(col("created_at").isNull(), "no_time")
        .when(~is_json(col("payload")), "bad_payload")
    )
    dated_df = events_df.withColumn("event_date", times.utc_date("created_at"))
    validated_df = evaluate_once(dated_df, reason=reason)
    valid_df = (
        validated_df.filter("reason IS NULL")
        .drop("reason")
        .dropDuplicates(["event_id"])
    )
    invalid_df = validated_df.filter("reason IS NOT NULL").dropDuplicates(["event_id"])
    # Limit the files per day, while still parallelizing a batch that is dominated by a single day.
    files_per_day = ceil(
        events_df.sparkSession.sparkContext.defaultParallelism / CORES_PER_DAY_FILE
    )
    partitioned_df = valid_df.repartition(
        "event_date", pmod(F.hash("event_id"), lit(files_per_day))
    )
    return StreamingPipeline(
        folder,
        events=AppendTable(partitioned_df, ["event_date"]),
        quarantine=AppendTable(invalid_df),
    )


def event_features(
    events_df: DataFrame, folder: str | None, num_partitions: int = NUM_PARTITIONS
) -> StreamingPipeline:
    """Maintain a `features` table that matches the batch event features of all rows so far."""
    counts_df = running_counts(events_df, "type")
    features_table = UpsertTable(
        counts_df,
        ["repo_id"],
        repo_partition_id(num_partitions),
        features_from_type_counts,
    )
    return StreamingPipeline(folder, f"{num_partitions} parts", features=features_table)


def deployment_features(
    deployments_df: DataFrame, folder: str | None, num_partitions: int = NUM_PARTITIONS
) -> StreamingPipeline:
    """Maintain the `time_invariant_features` of all rows so far in `features`.

    Recency is computed at read time. The number of refs per repository is unbounded, so each ref
    has its own state row and is counted when it is first seen.
    """
    counts_df = partial_counts(deployments_df, "ref")
    new_refs_df = (
        counts_df.selectExpr("repo_id", "detail AS new_ref").dropna().dropDuplicates()
    )
    num_tag_deployments = F.sum(
        when(versions.is_version_like("detail"), col("n")).otherwise(0)
    )
    grouped_by_repo = counts_df.unionByName(
        new_refs_df, allowMissingColumns=True
    ).groupBy("repo_id")
    totals_df = grouped_by_repo.agg(
        *named_columns(
            num_deployments="sum(n)",
            has_deployments="1",
            num_unique_refs="count(new_ref)",
            tag_based_deployment_ratio=num_tag_deployments / F.sum("n"),
            last_deployed_at=f"max({TIMESTAMP_EXPRS['last_at']})",
        )
    )
    features_table = UpsertTable(
        totals_df, ["repo_id"], repo_partition_id(num_partitions)
    )
    return StreamingPipeline(folder, f"{num_partitions} parts", features=features_table)


def daily_activity(events_df: DataFrame, folder: str | None) -> StreamingPipeline:
    """Upsert distinct event counts per repository, day and type into `days`, including late data."""
    counts_df = (
        events_df.filter("created_at IS NOT NULL AND type IS NOT NULL")
        .select("event_id", "repo_id", "type", "created_at")
        .dropDuplicates(["event_id"])
        .groupBy("repo_id", times.utc_date("created_at").alias("event_date"), "type")
        .agg(
            *named_columns(
                num_events="count(*)",
                first_at="min(created_at)",
                last_at="max(created_at)",
            )
        )
    )
    week = trunc("event_date", "week")
    return StreamingPipeline(
        folder, days=UpsertTable(counts_df, ["repo_id", "event_date", "type"], week)
    )


def push_to_deploy(
    events_df: DataFrame,
    deployments_df: DataFrame,
    folder: str | None,
    num_salts: int = NUM_SALTS,
) -> StreamingPipeline:
    """Join each push to deployments of its commit in the next 24 hours, appending to `matches`.

    The day is part of the join key, so a commit that is deployed for years is not compared with
    its entire history. Each deployment is replicated to both days that can hold a matching push.

    Adaptive query execution cannot split a skewed key in streaming state, so each side is assigned
    one of `num_salts` salts and replicated across all salts of the other side. Each pair still
    matches exactly once, and the pairs of one commit are spread over `num_salts` squared keys.
    State grows by a factor of `num_salts`, which cannot change after the first run in `folder`.
    """
    if num_salts < 1:
        raise ValueError("num_salts must be positive")

    def add_salts(
        df: DataFrame, id_column: str, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        df = df.withColumn(salt_column, pmod(F.hash(id_column), lit(num_salts)))
        return df.withColumn(other_salt_column, explode(lit(list(range(num_salts)))))

    push_events_df = events_df.filter("type = 'PushEvent' AND created_at IS NOT NULL")
    period = times.period_number("created_at", MAX_LEAD)
    salted_pushes_df = (
        evaluate_once(
            push_events_df, push=read_members(col("payload"), sha=("head", "string"))
        )
        .select("event_id", "repo_id", "created_at", "push.sha")
        .filter("sha IS NOT NULL")
        .dropDuplicates(["event_id"])
        .withColumn("period", period)
        .withColumnRenamed("created_at", "pushed_at")
        .transform(add_salts, "event_id", "push_salt", "deployment_salt")
    )
    salted_deployments_df = (
        deployments_df.select("deployment_id", "repo_id", "sha", "created_at")
        .dropna()
        .dropDuplicates(["deployment_id"])
        .withColumn("period", explode(array(period - 1, period)))
        .transform(add_salts, "deployment_id", "deployment_salt", "push_salt")
    )
    lead_seconds = times.whole_units_between("pushed_at", "created_at", times.SECOND)
    matches_df = (
        salted_deployments_df.join(
            salted_pushes_df,
            ["repo_id", "sha", "period", "push_salt", "deployment_salt"],
        )
        .filter(times.micros_between("pushed_at", "created_at").between(0, MAX_LEAD))
        .select(
            "deployment_id", "event_id", "repo_id", lead_seconds.alias("lead_seconds")
        )
    )
    return StreamingPipeline(
        folder, f"{num_salts} salts", matches=AppendTable(matches_df)
    )
