"""Persisted tables that later fetches are merged into.

Each merge is a join whose result overwrites a plain Parquet table. Merges are atomic and
idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from forgepulse.crawl.ingest import ELEMENT_FIELDS, explode_list_elements
from forgepulse.crawl.responses import (
    union_attempts,
    classify_responses,
    look_up_urls,
    prefilter_responses,
    prepare_for_lookup,
)
from forgepulse.functions.columns import named_columns
from forgepulse.operators.lookup import bloom_might_contain, salted_lookup
from forgepulse.runtime import materialize
from forgepulse.sources import buckets
from forgepulse.sources.exports import ExportStore
from forgepulse.sources.schemas import RESPONSE_SCHEMA

EVENT_HISTORY_COLUMNS = (
    "event_id",
    "type",
    "created_at",
    "first_seen_at",
    "last_seen_at",
    "num_pages",
)
PAGE_KEYS = ("url", "fetched_at", "fetch_id")

_ATTEMPT_RANK = "struct(ok, fetched_at, fetch_id)"
_IS_NOT_OLDER = "(updated_at < stored_at) IS NOT TRUE"

# The action for an upserted row. `was` holds the action of the row it replaces, if any.
_UPSERT_ACTION = "if(was IN ('kept', 'updated'), 'updated', 'inserted')"


def _is_inserted() -> Column:
    return col("action") == "inserted"


def _with_null_fetch_id(responses: DataFrame) -> DataFrame:
    return responses.withColumn("fetch_id", lit(None).cast("bigint"))


def select_best_attempts(attempts: DataFrame) -> DataFrame:
    """Return the best attempt for each URL, with `ok` indicating whether it succeeded.

    Successes rank above failures, with ties broken by latest fetch, then highest `fetch_id`. This
    is a total order, so the result does not depend on how attempts are ordered or batched.
    """
    attempt_struct = (
        "struct(ok, fetched_at, fetch_id, status_code, body, error_type, error_message)"
    )
    best = (
        classify_responses(attempts)
        .groupBy("url")
        .agg(*named_columns(best=f"max_by({attempt_struct}, {_ATTEMPT_RANK})"))
    )
    return best.select("url", "best.*")


def merge_refetches(responses: DataFrame, refetches: DataFrame) -> DataFrame:
    """Return the best response for each URL, preserving any URL bucketing without a shuffle.

    For an unbucketed table, a Bloom filter limits the shuffle mostly to refetched URLs. If there
    are too many of those for the filter, the table is bucketed first.
    """
    responses = prepare_for_lookup(refetches, responses)
    if buckets.count(responses, "url"):
        return buckets.upsert(
            responses,
            materialize(_select_winning_refetches(responses, refetches)),
            "url",
        )
    maybe_refetched = bloom_might_contain(col("url"), refetches).eqNullSafe(True)
    best_attempts = select_best_attempts(
        union_attempts(responses.filter(maybe_refetched), refetches)
    )
    merged = responses.filter(~maybe_refetched).unionByName(
        materialize(best_attempts.select(*RESPONSE_SCHEMA))
    )
    return buckets.clear_bucketing(merged, "url")


def _select_winning_refetches(responses: DataFrame, refetches: DataFrame) -> DataFrame:
    """Return the best refetch for each URL, unless the original response outranks it."""
    originals = look_up_urls(refetches.select("url").distinct(), responses).filter(
        "fetched_at IS NOT NULL"
    )
    original_ranks = _with_null_fetch_id(originals).select(
        "url", *named_columns(to_beat=_ATTEMPT_RANK)
    )
    candidates = select_best_attempts(refetches).join(original_ranks, "url", "left")
    return candidates.filter(f"to_beat IS NULL OR {_ATTEMPT_RANK} > to_beat").select(
        *RESPONSE_SCHEMA
    )


def drop_stale_repos(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Drop `incoming` repository rows that are known to be older than the stored row."""
    stored_timestamps = stored.selectExpr("repo_id", "updated_at AS stored_at")
    return (
        incoming.join(stored_timestamps, "repo_id", "left")
        .filter(_IS_NOT_OLDER)
        .drop("stored_at")
    )


def upsert_repos(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into the `stored` repository rows by `repo_id`."""
    return stored.join(changes, "repo_id", "anti").unionByName(changes)


class ResponseStore:
    """Stores the best known response for each URL, as ranked by `select_best_attempts`.

    Backed by the `api_responses` table, which is bucketed by URL so that neither merges nor later
    lookups shuffle the stored bodies.
    """

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        self._saved = ExportStore(spark, folder)

    def seed(self, responses: DataFrame) -> None:
        """Load initial-crawl responses not yet seeded. Safe to call after merging refetches."""
        seed_rows = _with_null_fetch_id(responses)
        if not self._saved.has("api_responses"):
            num_buckets = buckets.estimate_num_buckets(responses)
            classified = classify_responses(seed_rows.repartition(num_buckets, "url"))
            rows = classified.selectExpr(*seed_rows.columns, "ok", "'kept' AS action")
            self._saved.replace_bucketed("api_responses", rows, "url", num_buckets)
            return
        stored = self._stored()
        unseeded_urls = materialize(
            seed_rows.select("url").join(stored.filter(~_is_inserted()), "url", "anti")
        )
        if not unseeded_urls.isEmpty():
            candidates = seed_rows.unionByName(
                stored.filter(_is_inserted()).select(*seed_rows.columns)
            )
            best_attempts = select_best_attempts(
                prefilter_responses(candidates, unseeded_urls).join(
                    unseeded_urls, "url", "semi"
                )
            )
            action = expr("if(fetch_id IS NULL, 'kept', 'updated')")
            self._put(best_attempts.withColumn("action", action))

    def merge(self, refetches: DataFrame) -> None:
        """Upsert refetches that are new or outrank the stored response. Skip the write if none."""
        stored_ranks = self._stored().select(
            "url", *named_columns(to_beat=_ATTEMPT_RANK, was="action")
        )
        changes = materialize(
            select_best_attempts(refetches)
            .join(stored_ranks, "url", "left")
            .filter(f"was IS NULL OR {_ATTEMPT_RANK} > to_beat")
            .withColumn("action", expr(_UPSERT_ACTION))
        )
        if not changes.isEmpty():
            self._put(changes)

    def read(self) -> DataFrame:
        """Return responses with an `action` (kept, updated or inserted) vs. the initial crawl."""
        return self._stored().select(*RESPONSE_SCHEMA, "action")

    def refetched_urls(self) -> DataFrame:
        """Return each `url` whose stored response did not come from the initial crawl."""
        return self._stored().filter("action <> 'kept'").select("url")

    def _stored(self) -> DataFrame:
        return self._saved.read("api_responses")

    def _put(self, changes: DataFrame) -> None:
        stored = self._stored()
        old, new = (
            df.select("url", struct(*stored.columns).alias(side))
            for side, df in {"old": stored, "new": changes}.items()
        )
        joined = old.join(buckets.repartition_like(new, stored, "url"), "url", "full")
        merged = joined.selectExpr("coalesce(new, old) AS best").select("best.*")
        self._saved.replace_bucketed(
            "api_responses", merged, "url", buckets.count(stored, "url")
        )


class RepoStore:
    """Stores the flat, typed repository table `rows` and updates it from new crawls."""

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        self._saved = ExportStore(spark, folder)

    def seed(self, repos: DataFrame) -> None:
        """Load the flat repository rows that have not been seeded yet."""
        seed_rows = repos.withColumn("action", lit("kept"))
        if not self._saved.has("rows"):
            self._saved.replace(rows=seed_rows)
            return
        stored = self.read()
        unseeded = materialize(
            seed_rows.join(stored.filter(~_is_inserted()), "repo_id", "anti")
        )
        if not unseeded.isEmpty():
            crawled = drop_stale_repos(
                unseeded, stored.join(unseeded, "repo_id", "semi")
            )
            changes = upsert_repos(
                unseeded, crawled.withColumn("action", lit("updated"))
            )
            self._saved.replace(rows=upsert_repos(stored, materialize(changes)))

    def merge(self, incoming: DataFrame) -> None:
        """Upsert whole rows, skipping any that are known to be older than the stored row."""
        stored = self.read()
        previous_actions = stored.selectExpr("repo_id", "action AS was")
        changes = drop_stale_repos(stored, incoming).join(
            previous_actions, "repo_id", "left"
        )
        changes = materialize(
            changes.withColumn("action", expr(_UPSERT_ACTION)).drop("was")
        )
        self._saved.replace(rows=upsert_repos(stored, changes))

    def read(self) -> DataFrame:
        """Return repositories with an `action` (kept, updated or inserted) vs. the seed."""
        return self._saved.read("rows")


class EventHistory:
    """Stores deduplicated events from all polls of each repository's events page.

    Events are keyed by page URL, and a separate `links` table maps each repo_id to its `url`. A
    repository that is listed later, or whose link changes, therefore gets that URL's full history.
    Merged pages are committed atomically with their events, so no page is counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        self._saved = ExportStore(spark, folder)

    def merge(self, links: DataFrame, fetches: DataFrame) -> None:
        """Save the current `links` and merge any of their pages that are not yet processed."""
        links = materialize(links.select("repo_id", "url").dropna())
        new_pages = materialize(self._new_pages(links, fetches))
        events = _extract_event_observations(new_pages)
        pages = new_pages.select(*PAGE_KEYS)
        if self._saved.has("events"):
            events = self._saved.read("events").unionByName(events)
            pages = self._saved.read("pages").unionByName(pages)
        self._saved.replace(
            links=links, events=_merge_event_observations(events), pages=pages
        )

    def read(self) -> DataFrame:
        """Return each event's latest version, with first and last seen times and a page count."""
        events = self._saved.read("events")
        links = self._saved.read("links")
        history = salted_lookup(
            events, links, ["url"], spread_by=["event_id"], how="inner"
        )
        return history.select("repo_id", *EVENT_HISTORY_COLUMNS)

    def _new_pages(self, links: DataFrame, fetches: DataFrame) -> DataFrame:
        urls = links.select("url").distinct()
        page_key = struct(*PAGE_KEYS).alias("page")
        candidates = prefilter_responses(fetches, links)
        polls = salted_lookup(
            candidates, urls, ["url"], spread_by=["fetch_id"], how="semi"
        )
        new_pages = polls.select("*", page_key).dropDuplicates(["page"])
        if self._saved.has("pages"):
            new_pages = new_pages.join(
                self._saved.read("pages").select(page_key), "page", "anti"
            )
        return (
            classify_responses(new_pages)
            .filter("body_type = 'list'")
            .select(*PAGE_KEYS, "body")
        )


def _extract_event_observations(pages: DataFrame) -> DataFrame:
    """Return one row per page and event, keeping the first occurrence within each page."""
    fields = {
        name: ELEMENT_FIELDS["events"][name]
        for name in ("event_id", "type", "created_at")
    }
    return (
        explode_list_elements(pages, PAGE_KEYS, fields)
        .filter("event_id IS NOT NULL")
        .groupBy(*PAGE_KEYS, "event_id")
        .agg(
            *named_columns(
                type="min_by(type, pos)", created_at="min_by(created_at, pos)"
            )
        )
        .select(
            "*",
            *named_columns(
                first_seen_at="fetched_at", last_seen_at="fetched_at", num_pages="1L"
            ),
        )
        .drop("fetched_at")
    )


def _merge_event_observations(observations: DataFrame) -> DataFrame:
    aggregated = observations.groupBy("url", "event_id").agg(
        *named_columns(
            latest="max(struct(last_seen_at, fetch_id, type, created_at))",
            first_seen_at="min(first_seen_at)",
            num_pages="sum(num_pages)",
        )
    )
    return aggregated.select(
        "url", "event_id", "latest.*", "first_seen_at", "num_pages"
    )
