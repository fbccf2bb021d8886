"""Depth-first traversal of API links, starting from a set of documents.

1. Level by level, compute one *outline* (node count and links) for each reachable page.
2. Join the outlines to the walks, and resolve each walk's *visits* in a single grouped pass.
3. Flatten each visited page once, in its body's partition, and join its nodes to its visits.

As a result, linked bodies are never shuffled and rows are numbered without a sort. A deep walk
encounters far more links than pages, so it looks links up by hash only. A link with no matching
page stays nested in the visit that contains it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    desc,
    expr,
    inline,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from forgepulse.crawl.claims import START_DEPTH, resolve_visited_pages
from forgepulse.crawl.fields import (
    ALLOWED_KEYS,
    select_allowed_members,
    project_root_fields,
    order_url_fields_last,
)
from forgepulse.crawl.pages import with_nodes, with_outlines
from forgepulse.crawl.responses import (
    mark_as_missing,
    get_response_bodies,
    bucket_by_url,
    look_up_requests,
    look_up_urls,
    prepare_for_lookup,
    repo_documents,
)
from forgepulse.functions import json_nodes, links
from forgepulse.functions.columns import let, named_columns
from forgepulse.functions.json_values import read_size
from forgepulse.operators.lookup import salted_lookup, compute_salt_counts
from forgepulse.runtime import evaluate_once, materialize
from forgepulse.sources import buckets

# Path segments appended after a link: one for fetched content, plus success and failure markers.
FETCHED_SEGMENT = "__api__"
SUCCESS_MARKER = "__api_fetch__"
FAILURE_MARKER = "__api_error__"

# Schemas of the path table and the error log, excluding the leading walk key column.
PATH_COLUMNS = {
    "row_index": "bigint",
    "path": "string",
    "key": "string",
    "dtype": "string",
    "example_value": "string",
    "is_api_url": "boolean",
    "fetch_status": "string",
    "error_message": "string",
    "depth": "int",
}
ERROR_COLUMNS = {
    **dict.fromkeys(["path", "url", "error_type", "error_message"], "string"),
    "depth": "int",
}

# Columns of a resolved visit in addition to those of `LinkWalk.visits`.
_VISIT_RESOLUTION_COLUMNS = "demand", "dead_ends"


@dataclass(frozen=True)
class LinkWalk:
    """Independent traversals to `max_depth`, one per (`key`, cell) row of `origins`.

    A walk attempts each URL once, at its first occurrence at a depth less than `max_depth`. It
    skips any `url` in `visited`, and its own key if that is a URL. Paths are prefixed with
    `parent_path`. Beyond depth 1, `responses` must be bucketed by URL, which both factory methods
    ensure.
    """

    origins: DataFrame
    responses: DataFrame
    api_prefix: str
    max_depth: int
    key: str = "repo_id"
    parent_path: str = ""
    visited: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.max_depth < 0:
            raise ValueError("max_depth must not be negative")

    @classmethod
    def of_repositories(
        cls,
        repo_names: DataFrame,
        responses: DataFrame,
        api_prefix: str,
        max_depth: int,
        allowed_keys: Sequence[str] = ALLOWED_KEYS,
    ) -> Self:
        """Create walks from the allowed members of each listed repository's root document."""
        responses = bucket_by_url(responses) if max_depth > 1 else responses
        roots = project_root_fields(
            repo_documents(repo_names, responses, api_prefix), allowed_keys
        )
        return cls(roots, responses, api_prefix, max_depth)

    @classmethod
    def of_documents(
        cls,
        documents: DataFrame,
        responses: DataFrame,
        api_prefix: str,
        max_depth: int,
        parent_path: str = "",
        visited: DataFrame | None = None,
        allowed_keys: Sequence[str] | None = None,
    ) -> Self:
        """Create walks from any valid JSON in (start_url, body). `allowed_keys` filters objects."""
        responses = bucket_by_url(responses) if max_depth > 1 else responses
        cell = json_nodes.to_cell("body")
        if allowed_keys is not None:
            allowed_members = order_url_fields_last(
                select_allowed_members("body", allowed_keys)
            )
            cell = when(
                cell.startswith("{"), json_nodes.to_object_cell(allowed_members)
            ).otherwise(cell)
        origins = evaluate_once(documents.select("start_url", "body"), cell=cell).drop(
            "body"
        )
        return cls(
            origins, responses, api_prefix, max_depth, "start_url", parent_path, visited
        )

    @cached_property
    def starts(self) -> DataFrame:
        """The origins, materialized with their `depth` and outline (`num_nodes` and `links`)."""
        origins = self.origins.select(
            "*", *named_columns(depth=lit(START_DEPTH), text="cell")
        )
        return materialize(
            self._with_outlines(origins, self.max_depth, self.parent_path)
        )

    @cached_property
    def visits(self) -> DataFrame:
        """One row per origin and attempted link, with its outcome and row ranges (`stretches`)."""
        if self.max_depth == 1:
            return self._settled
        unmatched_links = self._settled.selectExpr(
            self.key, "path", "depth", "explode(dead_ends) AS link"
        )
        visit_cols = named_columns(
            url="link.url",
            path="concat(path, link.path)",
            depth="depth + 1 + link.depth",
            num_nodes="0L",
            stretches="array(struct(link.row AS shift, 1 AS size))",
        )
        missing = mark_as_missing(unmatched_links.select(self.key, *visit_cols))
        return _union_all([self._settled.drop(*_VISIT_RESOLUTION_COLUMNS), missing])

    def tried(self) -> DataFrame:
        """Return (key, url, path, depth) for each link that a walk attempts."""
        if self.max_depth > 1:
            return self._followed().select(self.key, "url", "path", "depth")
        return self.starts.select(self.key, inline("links")).drop("node")

    def outcomes(self) -> DataFrame:
        """Return each origin without its cell, and each attempted link with its outcome."""
        return _union_all([self.starts.drop("cell", "links"), self._followed()])

    def documents(self) -> DataFrame:
        """Return the `outcomes` with their `stretches` and flattened `nodes`, for `build_path_rows`."""
        empty_visits = self._followed().filter("num_nodes = 0")
        return _union_all([self._start_documents(), self._fetched(), empty_visits])

    def rows(self) -> DataFrame:
        """Return the path table, where each link is followed by its marker, then its content."""
        return build_path_rows(self.documents(), self.key)

    def start_rows(self) -> DataFrame:
        """Return only the origins' rows of the path table, without flattening linked pages."""
        return build_path_rows(self._start_documents(), self.key)

    def errors(self) -> DataFrame:
        """Return the error log, which requires only the response outcomes."""
        classified = (
            self.visits
            if self.max_depth > 1
            else look_up_requests(self.tried(), self.responses)
        )
        return build_error_log(classified, self.key)

    @cached_property
    def _linked(self) -> DataFrame:
        """The responses used to compute page outlines and later to flatten the pages."""
        return prepare_for_lookup(
            self.starts.selectExpr("explode(links.url) AS url"), self.responses
        )

    @cached_property
    def _first_pages(self) -> DataFrame:
        return self._pages(_get_links_at_depth(0, [self.starts], self.key), 0)

    @cached_property
    def _salts(self) -> Column | None:
        """Salt counts shared by both joins of a depth-1 walk. Other joins compute their own."""
        return (
            compute_salt_counts(self._first_pages, "url")
            if self.max_depth == 1
            else None
        )

    @cached_property
    def _settled(self) -> DataFrame:
        """The resolved `visits`, excluding unmatched links, which stay nested in `dead_ends`."""
        if self.max_depth == 1:
            return self._first_visits()
        levels = [self.starts.select(self.key, "depth", "num_nodes", "links")]
        for depth in range(self.max_depth):
            frontier = materialize(
                self._known(_get_links_at_depth(depth, levels, self.key))
            )
            # Last-level pages have no links, so duplicates cost less than a shuffle to remove them.
            is_last = depth == self.max_depth - 1
            frontier = frontier.distinct() if depth and not is_last else frontier
            level_pages = self._spread(
                frontier, self._pages(frontier, depth), ["url"], "inner"
            )
            levels.append(level_pages if is_last else materialize(level_pages))
        null_cols = dict.fromkeys(
            ["url", "body_type", "outcome", "reason"], expr("string(NULL)")
        )
        pages = _union_all([levels[0].withColumns(null_cols), *levels[1:]])
        return materialize(resolve_visited_pages(pages, self.key))

    def _known(self, frontier: DataFrame) -> DataFrame:
        """Return the (key, url) rows of `frontier` whose URL has a response or is in `visited`.

        A hash collision only adds an extra page to a walk, as visit resolution compares full URLs.
        """
        urls = self.responses.select("url")
        url_hash = xxhash64("url").alias("_hash")
        if self.visited is not None:
            urls = urls.union(self.visited.select("url")).distinct()
        known_urls = buckets.clear_bucketing(urls, "url").select("url", url_hash)
        return (
            frontier.select(self.key, url_hash)
            .join(known_urls.hint("merge"), "_hash")
            .drop("_hash")
        )

    def _pages(self, frontier: DataFrame, depth: int) -> DataFrame:
        """Materialize one outline per distinct URL in the `frontier` at this depth.

        `demand` is an upper bound on the number of walks that reach the URL. A URL in `visited` has
        a null outcome.
        """
        url_counts = frontier.groupBy("url").agg(
            *named_columns(depth=lit(depth), demand="count(*)")
        )
        if self.visited is None:
            return materialize(self._outlined(url_counts, depth))
        unvisited, skipped = (
            url_counts.join(self.visited, "url", how) for how in ("anti", "semi")
        )
        return materialize(_union_all([self._outlined(unvisited, depth), skipped]))

    def _outlined(self, urls: DataFrame, depth: int) -> DataFrame:
        unused_cols = "ok", "status_code", "fetched_at"
        if self.max_depth > 1:
            pages = look_up_urls(urls, self._linked, text="body").drop(*unused_cols)
            return self._with_outlines(
                pages, self.max_depth - 1 - depth, f".{FETCHED_SEGMENT}"
            )
        pages = look_up_urls(
            urls, self._linked, read_size, num_nodes="content.num_items"
        )
        return pages.fillna(0, ["num_nodes"]).drop(*unused_cols)

    def _with_outlines(
        self, pages: DataFrame, last_depth: int, base_path: str
    ) -> DataFrame:
        """Replace each page's `text` with its `num_nodes` and `links`."""
        parse_args = self.api_prefix, last_depth, base_path
        if self.max_depth > 1:
            return (
                with_outlines(pages, *parse_args)
                .select("*", "outline.*")
                .drop("outline")
            )
        outline = _extract_outline(json_nodes.to_cell("text"), *parse_args)
        return pages.select("*", inline(array(outline))).drop("text")

    def _with_nodes(
        self, pages: DataFrame, last_depth: Column | int, base_path: str
    ) -> DataFrame:
        """Replace each page's `text` with its `nodes`."""
        parse_args = self.api_prefix, last_depth, base_path
        if self.max_depth > 1:
            return with_nodes(pages, *parse_args)
        nodes = _extract_nodes(json_nodes.to_cell("text"), *parse_args)
        return pages.withColumn("nodes", nodes).drop("text")

    def _first_visits(self) -> DataFrame:
        """Compute `visits` at depth 1. Origin links never conflict, so running sums give row offsets."""
        last_nodes = self.starts.selectExpr(self.key, "depth", "num_nodes - 1 AS node")
        start_links = self.starts.select(self.key, inline("links"))
        unvisited_pages = self._first_pages.filter("outcome IS NOT NULL").drop(
            "demand", "depth"
        )
        boundaries = _union_all(
            [self._spread(start_links, unvisited_pages, ["url"], "inner"), last_nodes]
        )
        node_window = Window.partitionBy(self.key).orderBy("node", desc("depth"))
        preceding_window = node_window.rowsBetween(Window.unboundedPreceding, -1)
        offset_cols = named_columns(
            inserted=zeroifnull(F.sum(col("num_nodes") + 1).over(preceding_window)),
            previous=lag("node", default=-1).over(node_window),
        )
        boundaries = materialize(boundaries.select("*", *offset_cols))
        link_range = "struct(inserted + node + 1 AS shift, int(num_nodes + 1) AS size)"
        start_range = "struct(inserted AS shift, int(node - previous) AS size)"
        start_ranges = (
            f"sort_array(collect_list({start_range}) FILTER (WHERE previous < node))"
        )
        starts = boundaries.groupBy(self.key).agg(
            *named_columns(stretches=start_ranges)
        )
        followed = boundaries.filter("depth = 0").withColumn(
            "stretches", expr(f"array({link_range})")
        )
        starts = starts.select("*", *named_columns(path="''", depth=str(START_DEPTH)))
        return _union_all([followed.drop("node", "inserted", "previous"), starts])

    def _spread(
        self, walks: DataFrame, pages: DataFrame, join_keys: list[str], how: str
    ) -> DataFrame:
        # Lead with a hash: Spark sorts on a key's 8-byte prefix where it can, and all URLs share it.
        hashed_dfs = [df.withColumn("_hash", F.hash("url")) for df in (walks, pages)]
        hashed_keys = ["_hash", *join_keys]
        joined = salted_lookup(
            *hashed_dfs, hashed_keys, spread_by=[self.key], how=how, salts=self._salts
        )
        return joined.drop("_hash")

    def _fetched(self) -> DataFrame:
        """Return the visits to non-empty pages, joined with their `nodes`.

        A deep page's nodes are larger than a visit row, so if only one walk reaches the page, the
        visit is shuffled to the page's bucket. For a shared page the nodes are shuffled instead,
        which spreads row generation across many tasks.
        """
        non_empty = self._settled.filter(f"depth > {START_DEPTH} AND num_nodes > 0")
        if self.max_depth <= 1:
            return self._with_shared_nodes(
                non_empty.drop(*_VISIT_RESOLUTION_COLUMNS), ["url"], 0
            )
        remaining_depth = self.max_depth - 1 - col("depth")
        is_shared = col("demand") > 1
        shared, unshared = (
            non_empty.filter(x).drop(*_VISIT_RESOLUTION_COLUMNS)
            for x in (is_shared, ~is_shared)
        )
        bodies = self._linked.selectExpr("url", "body AS text")
        unshared = buckets.repartition_like(unshared, bodies, "url").join(bodies, "url")
        shared = self._with_shared_nodes(shared, ["url", "depth"], remaining_depth)
        return _union_all(
            [self._with_nodes(unshared, remaining_depth, f".{FETCHED_SEGMENT}"), shared]
        )

    def _with_shared_nodes(
        self, visits: DataFrame, page_keys: list[str], remaining_depth: Column | int
    ) -> DataFrame:
        bodies = get_response_bodies(
            visits.select(*page_keys), self._linked
        ).selectExpr(*page_keys, "body AS text")
        flattened = self._with_nodes(bodies, remaining_depth, f".{FETCHED_SEGMENT}")
        return self._spread(visits, flattened, page_keys, "left")

    def _followed(self) -> DataFrame:
        return self.visits.filter(col("depth") > START_DEPTH)

    def _start_documents(self) -> DataFrame:
        start_visits = self._settled.filter(col("depth") == START_DEPTH).drop(
            *_VISIT_RESOLUTION_COLUMNS
        )
        start_visits = start_visits.drop(*(set(self.starts.columns) - {self.key}))
        starts = self.starts.drop("links").hint("merge").join(start_visits, self.key)
        starts = starts.withColumnRenamed("cell", "text")
        return self._with_nodes(starts, self.max_depth, self.parent_path)


def build_path_rows(documents: DataFrame, key: str = "repo_id") -> DataFrame:
    """Explode the markers and nodes of `LinkWalk.documents` into numbered rows, without a shuffle."""
    is_link = f"depth > {START_DEPTH}"
    is_success = "body_type IS NOT NULL"
    marker_name = f"if({is_success}, '{SUCCESS_MARKER}', '{FAILURE_MARKER}')"
    marker = f"""struct(
        concat('.', {marker_name}) AS path, {marker_name} AS key, coalesce(body_type, 'error') AS dtype,
        left(url, {json_nodes.PREVIEW_WIDTH}) AS example_value, true AS is_api_url, -1 AS depth)
    """
    offsets = expr(
        "flatten(transform(stretches, rows -> array_repeat(rows.shift, rows.size)))"
    )
    all_nodes = expr(
        f"concat(if({is_link}, array({marker}), array()), coalesce(nodes, array()))"
    )
    # Compute the offsets separately: a lambda inside the generator would disable its codegen.
    with_offsets = documents.withColumn("shifts", offsets)
    return with_offsets.select(
        "*", posexplode(all_nodes).alias("place", "node")
    ).select(
        key,
        expr("get(shifts, place) + place AS row_index"),
        concat("path", "node.path").alias("path"),
        *[
            f"node.{column}"
            for column in ("key", "dtype", "example_value", "is_api_url")
        ],
        *named_columns(
            fetch_status=f"if(node.depth < 0, if({is_success}, 'success', 'failed'), NULL)",
            error_message="if(node.depth < 0, concat(outcome, ': ', reason), NULL)",
            depth="depth + 1 + node.depth",
        ),
    )


def build_error_log(visits: DataFrame, key: str = "repo_id") -> DataFrame:
    """Return one row per failed link. A missing origin is not a link, so it is not logged."""
    failed = visits.filter(f"depth > {START_DEPTH} AND reason IS NOT NULL")
    return failed.selectExpr(
        key, "path", "url", "outcome AS error_type", "reason AS error_message", "depth"
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _get_links_at_depth(
    depth: int, pages: Sequence[DataFrame], key_col: str
) -> DataFrame:
    """Return (key, url, depth) for the links at this depth in any of the outlined `pages`."""
    # Exploding the full link structs would also read their paths.
    inline_links = "inline(arrays_zip(links.url, links.depth)) AS (url, below)"
    exploded = _union_all(
        [page.selectExpr(key_col, "depth", inline_links) for page in pages]
    )
    link_depths = exploded.selectExpr(key_col, "url", "depth + 1 + below AS depth")
    return link_depths.filter(col("depth") == depth)


def _extract_outline(
    cell: Column, api_prefix: str, last_depth: int, base_path: str
) -> Column:
    """Return a cell's `num_nodes` down to `last_depth`, and its shallower `links`, first per URL."""
    # Sorting makes duplicate URLs adjacent, with the earliest occurrence first.
    deduplicate_links = (
        "found -> filter(found, (link, at) -> NOT link.url <=> get(found, at - 1).url)"
    )

    def build_outline(nodes: Column) -> Column:
        def to_link(node: Column, index: Column) -> Column:
            url = json_nodes.string_value(node.cell)
            link = struct(
                *named_columns(url=url, node=index, path=node.path, depth=node.depth)
            )
            return when(
                (node.depth < last_depth) & links.is_followable(url, api_prefix), link
            )

        sorted_links = sort_array(array_compact(transform(nodes, to_link)))
        num_nodes = size(nodes).cast("bigint")
        return struct(
            *named_columns(
                num_nodes=num_nodes, links=let(sorted_links, deduplicate_links)
            )
        )

    return let(json_nodes.nodes(cell, last_depth, base_path=base_path), build_outline)


def _extract_nodes(
    cell: Column, api_prefix: str, last_depth: Column | int, base_path: str
) -> Column:
    """Return a cell's nodes in path table format, with each value replaced by a short preview."""

    def format_node(node: Column) -> Column:
        fields = named_columns(
            path=node.path,
            key=node.key,
            dtype=json_nodes.dtype(node.cell),
            example_value=json_nodes.preview(node.cell),
            is_api_url=links.is_api_url(json_nodes.string_value(node.cell), api_prefix),
            depth=node.depth,
        )
        return struct(*fields)

    return transform(
        json_nodes.nodes(cell, last_depth, base_path=base_path), format_node
    )
