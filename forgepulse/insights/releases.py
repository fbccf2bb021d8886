"""Release and deployment metrics per repository."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from forgepulse.functions import times, versions
from forgepulse.functions.columns import named_columns
from forgepulse.operators.ranks import (
    contains_median,
    compute_time_gaps,
    compute_value_ranks,
)
from forgepulse.runtime import materialize
from forgepulse.settings import NO_GROUP


def deployment_cadence(deployments: DataFrame) -> DataFrame:
    """Return the latest deployment and hours between deployments per repository and environment."""
    group_keys = ["repo_id", "environment"]
    valid_deployments = materialize(
        deployments.filter("created_at IS NOT NULL")
        .fillna({"environment": NO_GROUP})
        .select(*group_keys, "created_at", "deployment_id", "ref")
        .distinct()
    )
    latest = valid_deployments.groupBy(*group_keys).agg(
        *named_columns(
            num_deployments="count(*)",
            last_deployed_at="max(created_at)",
            last_ref="max_by(ref, struct(created_at, deployment_id))",
        )
    )
    middle_gap = when(contains_median("n_before", "n", "n_total"), col("gap"))
    gap_stats = (
        compute_value_ranks(
            compute_time_gaps(valid_deployments, group_keys, "created_at"),
            group_keys,
            "gap",
            weight="n",
        )
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                median_gap_hours=avg(middle_gap) / times.HOUR,
                max_gap_hours=F.max("gap") / times.HOUR,
            )
        )
    )
    return latest.join(gap_stats, group_keys, "left")


def check_deployed_tags(deployments: DataFrame, tags: DataFrame) -> DataFrame:
    """Count mismatches between version-like deployment refs and actual tags, per repository."""
    ref_counts = deployments.groupBy("repo_id", "ref").agg(
        *named_columns(n="count(DISTINCT deployment_id)")
    )
    tag_names = tags.selectExpr("repo_id", "name AS ref", "true AS listed").distinct()
    classified_refs = ref_counts.join(tag_names, ["repo_id", "ref"], "left").select(
        "repo_id",
        "n",
        *named_columns(
            tagged="listed IS NOT NULL",
            version_like=versions.is_version_like("ref"),
            prerelease=versions.is_prerelease("ref"),
        ),
    )
    conditions = {
        "num_deployments": "true",
        "num_tagged": "tagged",
        "num_version_like": "version_like",
        "num_false_hits": "version_like AND NOT tagged",
        "num_missed": "tagged AND NOT version_like",
        "num_prerelease": "tagged AND prerelease",
    }
    return classified_refs.groupBy("repo_id").agg(
        *named_columns(
            **{
                name: f"sum(if({condition}, n, 0))"
                for name, condition in conditions.items()
            }
        )
    )


def get_highest_release(tags: DataFrame) -> DataFrame:
    """Return each repository's highest stable version and whether it is the first stable tag listed.

    If it is not, features that treat the first tag as the latest are inaccurate.
    """
    version_parts = {
        part: versions.version_part("name", part) for part in versions.VERSION_PARTS
    }
    return (
        tags.filter(versions.is_stable("name"))
        .withColumns(version_parts)
        .dropna(subset=list(version_parts))
        .groupBy("repo_id")
        .agg(
            *named_columns(
                best="max_by(struct(name, pos, major, minor, patch), (major, minor, patch, -pos))",
                first_pos="min(pos)",
            )
        )
        .selectExpr("repo_id", "best.*", "best.pos = first_pos AS is_listed_first")
    )
