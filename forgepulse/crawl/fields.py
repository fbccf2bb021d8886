"""Extract the root document members relevant to repository health as rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    inline,
    lit,
    posexplode,
    zeroifnull,
)

from forgepulse.functions import json_nodes, links
from forgepulse.functions.columns import let, named_columns
from forgepulse.runtime import evaluate_once
from forgepulse.sources.schemas import NESTED_KEYS

# Allowlist of root members, in output order. Dotted entries are matched as literal keys here;
# use `select_nested_keys` to resolve them as nested paths.
ALLOWED_KEYS = (
    "fork",
    "html_url",
    "homepage",
    "created_at",
    "updated_at",
    "pushed_at",
    "size",
    "stargazers_count",
    "forks_count",
    "subscribers_count",
    "open_issues_count",
    "network_count",
    "has_issues",
    "has_projects",
    "has_downloads",
    "has_wiki",
    "has_pages",
    "has_discussions",
    "archived",
    "disabled",
    "allow_forking",
    "has_pull_requests",
    "owner.login",
    "owner.type",
    "license.key",
    "license.name",
    "license.spdx_id",
    "organization.login",
    "organization.type",
    "contributors_url",
    "commits_url",
    "issues_url",
    "issue_comment_url",
    "pulls_url",
    "releases_url",
    "languages_url",
    "branches_url",
    "tags_url",
    "events_url",
    "issue_events_url",
    "comments_url",
    "labels_url",
    "milestones_url",
    "deployments_url",
    "stargazers_url",
    "subscribers_url",
)


def select_allowed_members(
    doc: Column | str, keys: Sequence[str] = ALLOWED_KEYS
) -> Column:
    """Return the (key, cell) members of a JSON object that are in `keys`, in the order of `keys`."""
    return json_nodes.select_members(json_nodes.to_cell(doc), keys)


def is_url_field(cell: Column) -> Column:
    """Check whether the cell is a string containing `http`."""
    return coalesce(json_nodes.string_value(cell).contains("http"), lit(False))


def order_url_fields_last(members: Column) -> Column:
    """Move URL fields to the end, preserving the relative order within each group."""
    return let(
        members,
        lambda entries: concat(
            F.filter(entries, lambda entry: ~is_url_field(entry.cell)),
            F.filter(entries, lambda entry: is_url_field(entry.cell)),
        ),
    )


def _explode_members(documents: DataFrame, members: Column) -> DataFrame:
    return documents.select("repo_id", posexplode(members)).select(
        "repo_id", "pos", "col.*"
    )


def _dtype_and_value_columns() -> list[Column]:
    cell = col("cell")
    return named_columns(
        dtype=json_nodes.dtype(cell), value=json_nodes.scalar_value(cell)
    )


def select_keys(documents: DataFrame, keys: Sequence[str] = ALLOWED_KEYS) -> DataFrame:
    """Return each root's allowed members, numbered from 0, skipping missing keys but keeping nulls."""
    rows = _explode_members(documents, select_allowed_members("doc", keys))
    return rows.select("repo_id", "pos", "key", *_dtype_and_value_columns())


def order_url_fields(
    documents: DataFrame, keys: Sequence[str] = ALLOWED_KEYS
) -> DataFrame:
    """Return the `select_keys` rows with an `is_url` flag, renumbered with non-URL fields first."""
    rows = _explode_members(
        documents, order_url_fields_last(select_allowed_members("doc", keys))
    )
    is_url = is_url_field(col("cell")).alias("is_url")
    return rows.select("repo_id", "pos", "key", *_dtype_and_value_columns(), is_url)


def select_nested_keys(
    documents: DataFrame, keys: Sequence[str] = NESTED_KEYS
) -> DataFrame:
    """Return one row per `parent.child` key whose parent is an object containing that member."""
    parent_keys = sorted({key.partition(".")[0] for key in keys})
    parent_objects = _explode_members(
        documents, select_allowed_members("doc", parent_keys)
    ).filter("startswith(cell, '{')")
    children = parent_objects.select(
        "repo_id", col("key").alias("parent"), inline(json_nodes.members(col("cell")))
    )
    flattened = children.select(
        "repo_id",
        *named_columns(key="concat(parent, '.', key)"),
        *_dtype_and_value_columns(),
    )
    return flattened.filter(col("key").isin(*keys))


def flag_link_fields(documents: DataFrame, api_prefix: str) -> DataFrame:
    """Return every member of each root with `is_api_url` and `is_template_url` flags."""
    rows = _explode_members(documents, json_nodes.members(json_nodes.to_cell("doc")))
    text = json_nodes.string_value(col("cell"))
    flags = named_columns(
        is_api_url=links.is_api_url(text, api_prefix),
        is_template_url=links.is_template(text),
    )
    return rows.select("repo_id", "key", *flags)


def project_root_fields(
    documents: DataFrame, keys: Sequence[str] = ALLOWED_KEYS
) -> DataFrame:
    """Replace `doc` with a `cell` of its ordered, allowed members; count URL and non-URL fields."""
    with_fields = evaluate_once(
        documents, fields=order_url_fields_last(select_allowed_members("doc", keys))
    )
    fields = col("fields")
    num_urls = array_size(F.filter(fields, lambda entry: is_url_field(entry.cell)))
    return with_fields.select(
        "repo_id",
        "url",
        "outcome",
        *named_columns(
            cell=json_nodes.to_object_cell(fields),
            num_plain_fields=zeroifnull(array_size(fields) - num_urls).cast("bigint"),
            num_url_fields=zeroifnull(num_urls).cast("bigint"),
        ),
    )
