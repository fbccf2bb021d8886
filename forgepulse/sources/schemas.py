"""Declared schemas of the input tables, as mappings from column name to SQL type."""

from collections.abc import Mapping

# Root document fields that describe the repository itself.
ROOT_TIMESTAMP_FIELDS = ("created_at", "updated_at", "pushed_at")
ROOT_COUNT_FIELDS = (
    "size",
    "stargazers_count",
    "forks_count",
    "subscribers_count",
    "open_issues_count",
    "network_count",
)
ROOT_FLAG_FIELDS = (
    "fork",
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
)

# Nested objects in a root document, with the string fields extracted from each.
ROOT_OBJECT_FIELDS = {
    "owner": ("login", "type"),
    "license": ("key", "name", "spdx_id"),
    "organization": ("login", "type"),
}
NESTED_KEYS = tuple(
    f"{parent}.{key}" for parent, keys in ROOT_OBJECT_FIELDS.items() for key in keys
)

ROOT_SCALAR_TYPES = {
    **dict.fromkeys(ROOT_TIMESTAMP_FIELDS, "timestamp"),
    **dict.fromkeys(ROOT_COUNT_FIELDS, "bigint"),
    **dict.fromkeys(ROOT_FLAG_FIELDS, "boolean"),
}

RESPONSE_SCHEMA = {
    "url": "string",
    "status_code": "int",
    "body": "string",
    "error_type": "string",
    "error_message": "string",
    "fetched_at": "timestamp",
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "repo_names": {"repo_id": "bigint", "full_name": "string"},
    "api_responses": RESPONSE_SCHEMA,
    "api_refetches": {"fetch_id": "bigint", **RESPONSE_SCHEMA},
    "repos": {
        "repo_id": "bigint",
        "full_name": "string",
        **ROOT_SCALAR_TYPES,
        **{
            parent: "struct<" + ",".join(f"{key}:string" for key in keys) + ">"
            for parent, keys in ROOT_OBJECT_FIELDS.items()
        },
        "html_url": "string",
        "homepage": "string",
    },
    "repo_contributors": {
        "repo_id": "bigint",
        "contributor_id": "bigint",
        "login": "string",
        "type": "string",
        "contributions": "bigint",
    },
    "repo_languages": {"repo_id": "bigint", "language": "string", "bytes": "bigint"},
    "repo_tags": {
        "repo_id": "bigint",
        "pos": "int",
        "name": "string",
        "commit_sha": "string",
    },
    "repo_events": {
        "event_id": "string",
        "repo_id": "bigint",
        "type": "string",
        "actor_id": "bigint",
        "actor_login": "string",
        "payload": "string",
        "created_at": "timestamp",
        "received_at": "timestamp",
    },
    "repo_deployments": {
        "deployment_id": "bigint",
        "repo_id": "bigint",
        "ref": "string",
        "sha": "string",
        "environment": "string",
        "creator_id": "bigint",
        "created_at": "timestamp",
        "received_at": "timestamp",
    },
    "endpoint_failures": {
        "repo_id": "bigint",
        "endpoint": "string",
        "status_code": "int",
        "failed_at": "timestamp",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
