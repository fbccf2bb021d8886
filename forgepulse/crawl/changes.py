"""Detect field-level changes in root documents between consecutive fetches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, transform

from forgepulse.crawl.fields import ALLOWED_KEYS, select_allowed_members
from forgepulse.crawl.responses import (
    classify_responses,
    prefilter_responses,
    build_root_urls,
)
from forgepulse.functions import json_nodes, times
from forgepulse.functions.columns import named_columns
from forgepulse.operators.lookup import salted_lookup
from forgepulse.operators.ranks import add_row_numbers
from forgepulse.runtime import materialize


def root_field_changes(
    repo_names: DataFrame,
    attempts: DataFrame,
    api_prefix: str,
    keys: Sequence[str] = ALLOWED_KEYS,
) -> DataFrame:
    """Return one row per repository, version and key whose type or value changed in that version.

    Versions are the successful fetches of a root, numbered from 0. Consecutive versions are paired
    by a self-join on the version number, so the comparison for a frequently polled root is still
    distributed across many tasks.
    """
    root_urls = build_root_urls(repo_names, api_prefix)
    versions = materialize(
        _add_version_numbers(
            materialize(_extract_root_versions(root_urls, attempts, keys))
        )
    )
    previous_versions = versions.selectExpr(
        "url", "version + 1 AS version", "fields AS old_fields"
    )
    field_pairs_expr = (
        "explode(map_zip_with(old_fields, fields, (key, old, new) -> struct(old, new)))"
    )
    diffs = (
        versions.join(previous_versions, ["url", "version"])
        .selectExpr(
            "url", "version", "fetched_at", f"{field_pairs_expr} AS (key, sides)"
        )
        .filter("NOT (sides.old <=> sides.new)")
    )
    changes = salted_lookup(
        materialize(diffs),
        root_urls,
        ["url"],
        spread_by=["version", "key"],
        how="inner",
    )
    return changes.select(
        "repo_id",
        "version",
        "key",
        *named_columns(
            change="""CASE WHEN sides.old IS NULL THEN 'added'
                           WHEN sides.new IS NULL THEN 'removed' ELSE 'changed' END""",
            old_value="sides.old.value",
            new_value="sides.new.value",
        ),
        "fetched_at",
    )


def _extract_root_versions(
    root_urls: DataFrame, attempts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    def to_typed_entry(entry: Column) -> Column:
        value_cols = named_columns(
            dtype=json_nodes.dtype(entry.cell),
            value=json_nodes.scalar_value(entry.cell),
        )
        return struct(entry.key, struct(*value_cols))

    distinct_urls = root_urls.select("url").distinct()
    candidates = prefilter_responses(attempts, root_urls)
    root_fetches = salted_lookup(
        candidates, distinct_urls, ["url"], spread_by=["fetch_id"], how="inner"
    )
    entries = transform(select_allowed_members("body", keys), to_typed_entry).alias(
        "entries"
    )
    fetch_keys = ["url", "fetched_at", "fetch_id"]
    roots = (
        classify_responses(root_fetches)
        .filter("body_type = 'dict'")
        .select(*fetch_keys, entries)
    )
    return roots.dropDuplicates(fetch_keys).select(
        *fetch_keys, *named_columns(fields="map_from_entries(entries)")
    )


def _add_version_numbers(versions: DataFrame) -> DataFrame:
    hour_bucket = times.period_number("fetched_at", times.HOUR)
    numbered = add_row_numbers(
        versions, ["url"], hour_bucket, ["fetched_at", "fetch_id"]
    )
    return numbered.selectExpr(
        "url", "int(position) AS version", "fetched_at", "fields"
    )
