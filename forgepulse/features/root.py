"""Features derived only from a repository's root document."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import try_divide

from forgepulse.functions import times
from forgepulse.sources.schemas import ROOT_SCALAR_TYPES

AGE_SOURCE_COLUMNS = {
    "repo_age_days": "created_at",
    "days_since_update": "updated_at",
    "days_since_push": "pushed_at",
}


def root_features(repos: DataFrame, as_of: datetime) -> DataFrame:
    """Select the timestamps, counts and flags, and add each timestamp's age in whole days at `as_of`."""
    as_of_ts = times.timestamp_literal(as_of)
    age_columns = {
        name: times.whole_units_between(source_col, as_of_ts, times.DAY)
        for name, source_col in AGE_SOURCE_COLUMNS.items()
    }
    return repos.select("repo_id", *ROOT_SCALAR_TYPES).withColumns(age_columns)


def subscribers_to_stars_ratio() -> Column:
    """Return subscribers per star, a proxy for sustained versus casual interest.

    The ratio may exceed 1, and is null when there are no stars.
    """
    return try_divide("subscribers_count", "stargazers_count").alias(
        "subscribers_to_stars_ratio"
    )


def popularity_features(repos: DataFrame) -> DataFrame:
    """Select the star and subscriber counts and their ratio.

    The counts come from the root document because the corresponding lists are limited to one page.
    """
    return repos.select(
        "repo_id", "stargazers_count", "subscribers_count", subscribers_to_stars_ratio()
    )
