"""Release maturity features inferred from tag names."""

from pyspark.sql import DataFrame

from forgepulse.functions import versions
from forgepulse.functions.columns import named_columns


def classify_tags(tags: DataFrame) -> DataFrame:
    """Return each tag with its classification flags and version numbers.

    A tag can match several classes, or none.
    """
    return tags.select(
        "repo_id",
        "pos",
        "name",
        *named_columns(
            is_stable=versions.is_stable("name"),
            is_prerelease=versions.is_prerelease("name"),
            is_semver=versions.is_semver("name"),
            major=versions.version_part("name", "major"),
            minor=versions.version_part("name", "minor"),
        ),
    )


def tag_features(tags: DataFrame) -> DataFrame:
    """Return one feature row per repository with tags.

    Tags have no timestamp, so the first one listed is treated as the latest.
    """
    return (
        classify_tags(tags)
        .groupBy("repo_id")
        .agg(
            *named_columns(
                num_tags="count(*)",
                stable_tag_ratio="count_if(is_stable) / count(*)",
                prerelease_tag_ratio="count_if(is_prerelease) / count(*)",
                latest_tag_is_stable="min_by(is_stable, pos)",
                latest_tag_is_prerelease="min_by(is_prerelease, pos)",
                semver_tag_ratio="count_if(is_semver) / count(*)",
                num_major_versions="count(DISTINCT major)",
                num_minor_versions="count(DISTINCT major, minor)",
            )
        )
    )
