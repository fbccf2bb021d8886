"""Classify ingested API responses and look them up by URL.

Bodies make up most of the data, so lookups avoid shuffling them. If the responses are bucketed by
URL, the requested URLs are repartitioned to match the buckets. Otherwise the scan is prefiltered,
and only the columns derived from a body are passed to the join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from forgepulse.functions import json_nodes
from forgepulse.functions.columns import named_columns
from forgepulse.functions.json_values import is_json, read_members
from forgepulse.functions.links import root_url
from forgepulse.operators.lookup import (
    bucketed_lookup,
    fits_bloom_filter,
    bloom_might_contain,
    salted_lookup,
)
from forgepulse.runtime import evaluate_once
from forgepulse.sources import buckets
from forgepulse.sources.exports import ExportStore

# One of the `read_` functions in `json_values`.
BodyParser = Callable[[Column], Column]

SUCCESS = "success"
MISSING = "MissingResponse"
_MISSING_RESPONSE_REASON = "no response has landed for this URL"

# An ingested response always has a fetched_at, so null indicates an unmatched row in an outer join.
_OUTCOME = f"""
    CASE WHEN fetched_at IS NULL THEN '{MISSING}'
         WHEN error_type IS NOT NULL THEN error_type
         WHEN status_code >= 400 THEN 'HTTPError'
         WHEN NOT ok THEN 'JSONDecodeError'
         ELSE '{SUCCESS}' END
"""
_REASON = f"""
    CASE WHEN ok THEN NULL
         WHEN error_message <> '' THEN error_message
         WHEN fetched_at IS NULL THEN '{_MISSING_RESPONSE_REASON}'
         WHEN error_type IS NOT NULL THEN 'the request did not complete'
         WHEN status_code >= 400 THEN concat('the server answered with status ', status_code)
         ELSE 'the body is not one complete JSON value' END
"""
_FIRST_TOKEN = r'[\[{"]|[-+.\w]+'


def classify_responses(
    responses: DataFrame, parser: BodyParser | None = None
) -> DataFrame:
    """Add `ok`, `outcome`, `body_type` (for successes) and `reason` (for failures).

    A fetch succeeds if there is no transport error, the status is not an HTTP error and the body is
    a single JSON value. Otherwise, `outcome` identifies the first check that failed. If `parser` is
    given, the same parse also produces `content` for successful responses.
    """
    body = col("body")
    is_http_success = expr("error_type IS NULL AND coalesce(status_code, 0) < 400")
    if parser is None:
        parsed = evaluate_once(responses, ok=is_http_success & is_json(body))
    else:
        parsed = evaluate_once(responses, content=when(is_http_success, parser(body)))
        parsed = parsed.withColumn("ok", isnotnull("content"))
    body_type = when(col("ok"), json_nodes.dtype(regexp_extract(body, _FIRST_TOKEN, 0)))
    typed = evaluate_once(parsed, body_type=body_type)
    return typed.select("*", *named_columns(outcome=_OUTCOME, reason=_REASON))


def bucket_by_url(responses: DataFrame) -> DataFrame:
    """Return the responses bucketed by URL, writing to scratch space if not already bucketed."""
    return (
        responses
        if buckets.count(responses, "url")
        else save_bucketed_by_url(responses, None)
    )


def prepare_for_lookup(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the responses, bucketed by URL if `requests` has too many URLs for a Bloom filter.

    In either case, lookups of these URLs parse few unrequested bodies.
    """
    is_ready = buckets.count(responses, "url") or fits_bloom_filter(requests, "url")
    return responses if is_ready else bucket_by_url(responses)


def save_bucketed_by_url(
    responses: DataFrame, folder: str | None, num_buckets: int = 0
) -> DataFrame:
    """Save a scan as the bucketed table `api_responses`. This is the only shuffle of the bodies."""
    store = ExportStore(responses.sparkSession, folder)
    bucket_count = num_buckets or buckets.estimate_num_buckets(responses)
    store.replace_bucketed(
        "api_responses", responses.repartition(bucket_count, "url"), "url", bucket_count
    )
    return store.read("api_responses")


def exclude_urls(responses: DataFrame, urls: DataFrame) -> DataFrame:
    """Anti-join URL-bucketed responses against `urls`, which may be arbitrarily large."""
    return responses.join(
        buckets.repartition_like(urls.select("url"), responses, "url"), "url", "anti"
    )


def union_attempts(responses: DataFrame, refetches: DataFrame) -> DataFrame:
    """Union the initial crawl with the refetch log.

    Initial rows get a null `fetch_id`, which sorts before any refetch with the same timestamp.
    """
    return refetches.unionByName(responses, allowMissingColumns=True)


def prefilter_responses(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Bloom-filter a scan of responses, keeping all that match a `url` in materialized `requests`.

    With few URLs, false positives are rare. With any number of URLs, other kinds of response are
    still filtered out, because their URLs have a different last segment or segment count.
    """
    last_segment = substring_index("url", "/", -1)
    num_slashes = expr("length(url) - length(replace(url, '/'))")
    return responses.filter(
        bloom_might_contain(col("url"), requests, last_segment, num_slashes)
    )


def join_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Join materialized `requests` to their full responses on `url`, for `classify_responses`.

    Unless the responses are bucketed by URL, the requested bodies are shuffled once.
    """
    if buckets.count(responses, "url"):
        return bucketed_lookup(requests, responses, "url")
    return salted_lookup(requests, prefilter_responses(responses, requests), ["url"])


def get_response_bodies(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the `body` for each distinct `url` in materialized `requests`, all known successes.

    URL-bucketed responses yield one row per distinct request, including its columns. Unbucketed
    responses yield one row per URL and may include URLs that were not requested.
    """
    if buckets.count(responses, "url"):
        return buckets.repartition_like(requests.distinct(), responses, "url").join(
            responses, "url"
        )
    return classify_responses(prefilter_responses(responses, requests)).filter("ok")


def look_up_urls(
    urls: DataFrame,
    responses: DataFrame,
    parser: BodyParser | None = None,
    **derived_cols: Column | str,
) -> DataFrame:
    """Add `status_code`, `fetched_at` and the `classify_responses` result to each distinct `url`.

    `derived_cols` adds columns computed from `body` and from the `content` produced by `parser`.
    They are null unless the fetch succeeded. A body is shuffled only if one of them selects it.
    """
    if not buckets.count(responses, "url"):
        classified = _classify_and_project(
            prefilter_responses(responses, urls), ["url"], parser, derived_cols
        )
        return _fill_missing_outcomes(
            urls.join(classified.hint("merge"), "url", "left")
        )
    joined = buckets.repartition_like(urls, responses, "url").join(
        responses, "url", "left"
    )
    return _classify_and_project(joined, urls.columns, parser, derived_cols)


def look_up_requests(
    requests: DataFrame,
    responses: DataFrame,
    parser: BodyParser | None = None,
    **derived_cols: Column | str,
) -> DataFrame:
    """Like `look_up_urls`, for a materialized table with duplicate URLs. Each body is parsed once."""
    if buckets.count(responses, "url"):
        classified = look_up_urls(
            requests.select("url").distinct(), responses, parser, **derived_cols
        )
    else:
        classified = _classify_and_project(
            prefilter_responses(responses, requests), ["url"], parser, derived_cols
        )
    return _fill_missing_outcomes(salted_lookup(requests, classified, ["url"]))


def _classify_and_project(
    responses: DataFrame,
    keep_cols: list[str],
    parser: BodyParser | None,
    derived_cols: dict,
) -> DataFrame:
    classified = classify_responses(responses, parser)
    outcome_cols = ["ok", "body_type", "outcome", "reason"]
    if derived_cols:
        values = [when(col("ok"), value) for value in named_columns(**derived_cols)]
        classified = evaluate_once(
            classified,
            derived=struct(*named_columns(**dict(zip(derived_cols, values)))),
        )
    derived_fields = [f"derived.{name}" for name in derived_cols]
    return classified.select(
        *keep_cols, "status_code", "fetched_at", *outcome_cols, *derived_fields
    )


def _fill_missing_outcomes(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            "ok": expr("ok IS TRUE"),
            "outcome": coalesce("outcome", lit(MISSING)),
            "reason": expr(
                f"if(outcome IS NULL, '{_MISSING_RESPONSE_REASON}', reason)"
            ),
        }
    )


def mark_as_missing(requests: DataFrame) -> DataFrame:
    """Set `outcome` and `reason` for requests that have no ingested response."""
    return requests.withColumns(
        {"outcome": lit(MISSING), "reason": lit(_MISSING_RESPONSE_REASON)}
    )


def build_root_urls(repo_names: DataFrame, api_prefix: str) -> DataFrame:
    """Return (repo_id, url) for each listed repository."""
    return repo_names.select("repo_id", root_url("full_name", api_prefix).alias("url"))


def repo_documents(
    repo_names: DataFrame, responses: DataFrame, api_prefix: str
) -> DataFrame:
    """Return each repository's root object as `doc`, with an `outcome` that explains any null."""
    return classify_responses(
        join_responses(build_root_urls(repo_names, api_prefix), responses)
    ).select(
        "repo_id",
        "url",
        *named_columns(
            outcome="if(body_type <> 'dict', 'NotAnObject', outcome)",
            doc="if(body_type = 'dict', body, NULL)",
        ),
    )


def extract_root_members(
    documents: DataFrame, **member_specs: tuple[str, str]
) -> DataFrame:
    """Return `repo_id` and the requested JSON members for each repository with a root document."""
    roots = documents.filter("doc IS NOT NULL")
    members = read_members(col("doc"), **member_specs)
    return evaluate_once(roots, root=members).select("repo_id", "root.*")


def extract_endpoint_links(documents: DataFrame, endpoints: Sequence[str]) -> DataFrame:
    """Return one (repo_id, endpoint, url) row per root and endpoint; `url` is null if absent."""
    links = extract_root_members(
        documents, **{name: (f"{name}_url", "string") for name in endpoints}
    )
    return links.unpivot("repo_id", list(endpoints), "endpoint", "url")


def has_endpoint_shape() -> Column:
    """Check that `body_type` matches the `endpoint`: an object for languages, otherwise a list."""
    return expr("body_type <=> if(endpoint = 'languages', 'dict', 'list')")
