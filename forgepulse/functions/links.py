"""Column expressions for building and classifying URLs. All predicates return false for null."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit


def root_url(full_name: Column | str, api_prefix: str) -> Column:
    """Build the URL of a repository's root document. `full_name` is not escaped or normalized."""
    return concat(lit(f"{api_prefix}repos/"), full_name)


def is_api_url(url: Column, api_prefix: str) -> Column:
    """Check whether the URL starts with the API prefix, even if it cannot be fetched as is."""
    return coalesce(url.startswith(api_prefix), lit(False))


def is_template(url: Column) -> Column:
    """Check whether the URL is a template that needs expanding, such as `.../commits{/sha}`."""
    return coalesce(url.contains("{") & url.contains("}"), lit(False))


def is_followable(url: Column, api_prefix: str) -> Column:
    """Check whether the URL is a non-template API URL that a collector can fetch."""
    return is_api_url(url, api_prefix) & ~is_template(url)
