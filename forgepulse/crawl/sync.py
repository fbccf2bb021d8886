"""Merge a new crawl into the archive without losing history to partial pages or failed fetches.

Each crawled repository is assigned an *action* per endpoint:

- `failed`: there is no usable response, so the stored rows are kept.
- `replaced`: the response is the complete list, so it overwrites all stored rows.
- `merged`: the response may contain only the newest part of the list. Its rows are upserted,
  replacing stored rows with the same key.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, struct, when

from forgepulse.crawl.ingest import (
    get_endpoint_bodies,
    parse_endpoint_rows,
    nest_repos,
    parse_repos,
)
from forgepulse.crawl.merge import drop_stale_repos, upsert_repos
from forgepulse.features.table import Archive
from forgepulse.functions import times
from forgepulse.functions.columns import named_columns
from forgepulse.functions.json_values import read_size
from forgepulse.operators.lookup import salted_lookup
from forgepulse.operators.ranks import add_row_numbers
from forgepulse.runtime import run_in_parallel, materialize
from forgepulse.settings import FEATURE_ENDPOINTS, PAGE_SIZE
from forgepulse.sources.schemas import TABLE_SCHEMAS

# The column that identifies a row within a repository, per endpoint.
ENDPOINT_KEY_COLUMNS = {
    "contributors": "contributor_id",
    "languages": "language",
    "tags": "name",
    "events": "event_id",
    "deployments": "deployment_id",
}

# Account fields archived with each record, in addition to those the features need.
ACCOUNT_FIELDS = {
    "contributors": {"login": ("login", "string"), "type": ("type", "string")},
    "events": {
        "actor_id": ("actor.id", "bigint"),
        "actor_login": ("actor.login", "string"),
    },
    "deployments": {"sha": ("sha", "string"), "creator_id": ("creator.id", "bigint")},
}

REPO_ENDPOINT_KEYS = ["repo_id", "endpoint"]
TAGS_PER_BUCKET = 4096


@dataclass(frozen=True)
class ArchiveSync:
    """Merges a crawl, given as its root `documents` and `responses`, into the `stored` archive.

    If an endpoint failed without any response, `as_of` is recorded as its failure time.
    """

    stored: Archive
    documents: DataFrame
    responses: DataFrame
    as_of: datetime
    page_size: int = PAGE_SIZE

    def archive(self) -> Archive:
        """Return the archive with the crawl merged in. The merge is idempotent."""
        crawled_repos = nest_repos(parse_repos(self.documents)).select(
            *TABLE_SCHEMAS["repos"]
        )
        repos = upsert_repos(
            self.stored.repos,
            materialize(drop_stale_repos(self.stored.repos, crawled_repos)),
        )
        failures = self._failures()
        tables = run_in_parallel(
            repos.sparkSession, [partial(self._rows, x) for x in ENDPOINT_KEY_COLUMNS]
        )
        return Archive(
            repos=repos, failures=failures, **dict(zip(ENDPOINT_KEY_COLUMNS, tables))
        )

    def report(self, synced: Archive) -> DataFrame:
        """Return the action and change counts for each crawled repository and endpoint."""
        changes = reduce(
            DataFrame.union, [self._changes(x, synced) for x in FEATURE_ENDPOINTS]
        )
        incomplete = synced.failures.selectExpr(
            *REPO_ENDPOINT_KEYS, "true AS is_incomplete"
        ).distinct()
        summary = self._pages.selectExpr(*REPO_ENDPOINT_KEYS, "step AS action").join(
            changes, REPO_ENDPOINT_KEYS, "left"
        )
        return (
            summary.fillna(0).join(incomplete, REPO_ENDPOINT_KEYS, "left").fillna(False)
        )

    @cached_property
    def _pages(self) -> DataFrame:
        """Endpoint bodies with their action, named `step` because events already have an `action`."""
        endpoint, body = col("endpoint"), col("body")
        is_short_page = read_size(body).num_items < self.page_size
        is_complete = (endpoint == "languages") | (
            endpoint.isin("contributors", "tags") & is_short_page
        )
        action = (
            when(body.isNull(), "failed")
            .when(is_complete, "replaced")
            .otherwise("merged")
        )
        bodies = get_endpoint_bodies(self.documents, self.responses, FEATURE_ENDPOINTS)
        return materialize(bodies.withColumn("step", action), ["endpoint"])

    def _rows(self, endpoint: str) -> DataFrame:
        columns = list(TABLE_SCHEMAS[f"repo_{endpoint}"])
        key_cols = ["repo_id", ENDPOINT_KEY_COLUMNS[endpoint]]
        pages = self._pages.filter(col("endpoint") == endpoint)
        pages = pages.withColumnRenamed("fetched_at", "received_at")
        passthrough_cols = ["repo_id", "step", "received_at"]
        account_fields = ACCOUNT_FIELDS.get(endpoint, {})
        incoming = materialize(
            parse_endpoint_rows(pages, endpoint, passthrough_cols, **account_fields)
        )

        existing = getattr(self.stored, endpoint)
        if endpoint not in ("events", "deployments"):
            actions = pages.select("repo_id", "step")
            existing = salted_lookup(existing, actions, ["repo_id"]).filter(
                "NOT step <=> 'replaced'"
            )
        if endpoint != "languages":
            upserts = incoming.filter("step = 'merged'").dropna(subset=key_cols)
            deduplicated = upserts.groupBy(*key_cols).agg(
                min_by(struct("*"), "pos").alias("row")
            )
            incoming = incoming.filter("step = 'replaced'").union(
                deduplicated.select("row.*")
            )
            existing = existing.join(upserts, key_cols, "anti")
        if endpoint == "tags":
            return _merge_tag_positions(incoming, existing).select(*columns)
        return incoming.select(*columns).union(existing.select(*columns))

    def _failures(self) -> DataFrame:
        """Clear failures resolved by a complete list; add new ones only for unarchived repositories."""
        unresolved = self.stored.failures.join(
            self._pages.filter("step = 'replaced'"), REPO_ENDPOINT_KEYS, "anti"
        )
        new_failures = self._pages.filter("step = 'failed'").join(
            self.stored.repos, "repo_id", "anti"
        )
        failed_at = coalesce("fetched_at", times.timestamp_literal(self.as_of))
        unrecorded = new_failures.join(
            self.stored.failures, REPO_ENDPOINT_KEYS, "anti"
        ).withColumn("failed_at", failed_at)
        return unresolved.unionByName(
            unrecorded.select(*TABLE_SCHEMAS["endpoint_failures"])
        )

    def _changes(self, endpoint: str, synced: Archive) -> DataFrame:
        key_cols = ["repo_id", ENDPOINT_KEY_COLUMNS[endpoint]]
        before = getattr(self.stored, endpoint).selectExpr(*key_cols, "true AS is_old")
        after = getattr(synced, endpoint).selectExpr(*key_cols, "false AS is_old")
        key_counts = named_columns(
            before="count_if(is_old)", after="count_if(NOT is_old)"
        )
        repo_counts = named_columns(
            endpoint=lit(endpoint),
            num_before="sum(before)",
            num_after="sum(after)",
            num_gained=f"count({key_cols[1]}) FILTER (WHERE before = 0)",
            num_lost=f"count({key_cols[1]}) FILTER (WHERE after = 0)",
        )
        return (
            before.union(after)
            .groupBy(*key_cols)
            .agg(*key_counts)
            .groupBy("repo_id")
            .agg(*repo_counts)
        )


def _merge_tag_positions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Union both sets of tags. For merged repositories, renumber them with incoming tags first."""
    bucketed = existing.withColumn("band", expr(f"pos DIV {TAGS_PER_BUCKET}"))
    tags = materialize(
        bucketed.unionByName(
            incoming.select(*existing.columns, *named_columns(band="-1L"))
        )
    )
    is_merged = expr("step <=> 'merged'")
    numbered = add_row_numbers(
        tags.filter(is_merged), ["repo_id"], col("band"), ["pos"]
    )
    repositioned = numbered.withColumn("pos", col("position").cast("int")).select(
        *tags.columns
    )
    return tags.filter(~is_merged).union(repositioned)
