"""Parse raw responses into typed tables. A type mismatch nulls only the affected column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, lit, posexplode, struct, when

from forgepulse.crawl.responses import (
    extract_endpoint_links,
    has_endpoint_shape,
    classify_responses,
    extract_root_members,
    join_responses,
)
from forgepulse.features.table import Archive
from forgepulse.functions.columns import named_columns
from forgepulse.functions.json_values import (
    MemberSpecs,
    read_raw_element_values,
    read_elements,
    read_entries,
)
from forgepulse.runtime import materialize
from forgepulse.settings import FEATURE_ENDPOINTS
from forgepulse.sources.schemas import (
    NESTED_KEYS,
    ROOT_OBJECT_FIELDS,
    ROOT_SCALAR_TYPES,
)

# JSON paths in the root document, their types, and the flattened columns they map to.
REPO_FIELD_TYPES = {
    "full_name": "string",
    **ROOT_SCALAR_TYPES,
    **dict.fromkeys(NESTED_KEYS, "string"),
    "html_url": "string",
    "homepage": "string",
}
REPO_PATHS = {path.replace(".", "_"): path for path in REPO_FIELD_TYPES}
REPO_COLUMNS = {"repo_id": "bigint"} | {
    name: REPO_FIELD_TYPES[path] for name, path in REPO_PATHS.items()
}

# For each list endpoint, maps column name to (JSON path within an element, type). The `json` type
# preserves a top-level member of the element as raw JSON text.
ELEMENT_FIELDS = {
    "contributors": {
        "contributor_id": ("id", "bigint"),
        "contributions": ("contributions", "bigint"),
    },
    "tags": {
        "name": ("name", "string"),
        "commit_sha": ("commit.sha", "string"),
    },
    "events": {
        "event_id": ("id", "string"),
        "type": ("type", "string"),
        "action": ("payload.action", "string"),
        "created_at": ("created_at", "timestamp"),
        "payload": ("payload", "json"),
    },
    "deployments": {
        "deployment_id": ("id", "bigint"),
        "ref": ("ref", "string"),
        "environment": ("environment", "string"),
        "created_at": ("created_at", "timestamp"),
    },
}


def parse_repos(documents: DataFrame) -> DataFrame:
    """Parse each root document into one flat, typed row."""
    member_specs = {
        name: (path, REPO_FIELD_TYPES[path]) for name, path in REPO_PATHS.items()
    }
    return extract_root_members(documents, **member_specs)


def flatten_repos(repos: DataFrame) -> DataFrame:
    """Flatten the archive's nested repository table to the schema returned by `parse_repos`."""
    return repos.select("repo_id", *named_columns(**REPO_PATHS))


def nest_repos(repos: DataFrame) -> DataFrame:
    """Rebuild the nested struct columns; the inverse of `flatten_repos`."""
    struct_cols = {
        parent: struct(*named_columns(**{key: f"{parent}_{key}" for key in keys}))
        for parent, keys in ROOT_OBJECT_FIELDS.items()
    }
    return repos.withColumns(struct_cols).drop(
        *[key.replace(".", "_") for key in NESTED_KEYS]
    )


def get_failed_roots(documents: DataFrame) -> DataFrame:
    """Return the listed repositories that have no root document, with the failure reason."""
    return documents.filter("doc IS NULL").select("repo_id", "url", "outcome")


def get_endpoint_bodies(
    documents: DataFrame, responses: DataFrame, endpoints: Sequence[str]
) -> DataFrame:
    """Return the valid `body` for each root and endpoint, or an `outcome` explaining its absence.

    In addition to fetch failures, the outcome can be `NoLink` or `UnexpectedShape`. The response's
    `status_code` and `fetched_at` are also included.
    """
    links = materialize(extract_endpoint_links(documents, endpoints))
    has_unexpected_shape = col("ok") & ~has_endpoint_shape()
    fetched = classify_responses(
        join_responses(links.filter("url IS NOT NULL"), responses)
    ).select(
        *links.columns,
        *named_columns(
            outcome=when(has_unexpected_shape, "UnexpectedShape").otherwise(
                col("outcome")
            ),
            body=when(has_endpoint_shape(), col("body")),
        ),
        "status_code",
        "fetched_at",
    )
    missing_links = links.filter("url IS NULL").withColumn("outcome", lit("NoLink"))
    return fetched.unionByName(missing_links, allowMissingColumns=True)


def failed_endpoints(bodies: DataFrame) -> DataFrame:
    """Return the rows from `get_endpoint_bodies` that have no valid body."""
    failed = bodies.filter("body IS NULL").drop("body")
    return failed.withColumnRenamed("fetched_at", "failed_at")


def parse_endpoint_rows(
    bodies: DataFrame,
    endpoint: str,
    keys: Sequence[str] = ("repo_id",),
    **extra_members: tuple[str, str],
) -> DataFrame:
    """Parse an endpoint into typed rows: one per language, or one per list element with its `pos`.

    `extra_members` specifies additional members to extract from each element.
    """
    endpoint_bodies = bodies.filter(col("endpoint") == endpoint)
    if endpoint == "languages":
        language_bytes = inline(read_entries(col("body"), "bigint"))
        return endpoint_bodies.select(*keys, language_bytes.alias("language", "bytes"))
    return explode_list_elements(
        endpoint_bodies, keys, ELEMENT_FIELDS[endpoint] | extra_members
    )


def explode_list_elements(
    bodies: DataFrame, keys: Sequence[str], member_specs: MemberSpecs
) -> DataFrame:
    """Explode each `body` into one typed row per element. Non-object elements yield null members."""
    body = col("body")
    typed_specs = {
        name: spec for name, spec in member_specs.items() if spec[1] != "json"
    }
    raw_json_cols = {
        name: read_raw_element_values(body, member_specs[name][0])
        for name in member_specs
        if name not in typed_specs
    }
    elements = arrays_zip(
        *named_columns(typed=read_elements(body, **typed_specs), **raw_json_cols)
    )
    rows = bodies.select(*keys, posexplode(elements)).select(
        *keys, "pos", "col.*", "col.typed.*"
    )
    return rows.select(*keys, "pos", *member_specs)


def build_archive_from_crawl(documents: DataFrame, responses: DataFrame) -> Archive:
    """Build all typed tables for a crawl from a single lookup of the five endpoints.

    List endpoints include only their first page, so counts derived from them are lower bounds.
    """
    documents = materialize(documents)
    bodies = materialize(
        get_endpoint_bodies(documents, responses, FEATURE_ENDPOINTS), ["endpoint"]
    )
    tables = {
        endpoint: parse_endpoint_rows(bodies, endpoint)
        for endpoint in FEATURE_ENDPOINTS
    }
    return Archive(
        repos=parse_repos(documents), failures=failed_endpoints(bodies), **tables
    )


def to_archive_tables(archive: Archive) -> dict[str, DataFrame]:
    """Convert `build_archive_from_crawl` output to the table names and schemas archive jobs read."""
    return archive.tables() | {"repos": nest_repos(archive.repos)}
