"""Schema profiling and coverage metrics for the collected JSON."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from forgepulse.crawl.responses import (
    extract_endpoint_links,
    look_up_requests,
    has_endpoint_shape,
)
from forgepulse.functions import json_nodes
from forgepulse.functions.columns import named_columns
from forgepulse.functions.json_values import is_json, read_size
from forgepulse.operators.lookup import salted_lookup
from forgepulse.runtime import evaluate_once, materialize, repartition_small_scan
from forgepulse.settings import ENDPOINTS, PAGE_SIZE
from forgepulse.sources.literals import single_column_table

# Documents nested deeper than this need extra passes, each covering twice as many levels.
LEVELS_PER_PASS = 8


def profile_schema(
    documents: DataFrame, group_col: str, doc_count_col: str
) -> DataFrame:
    """Profile the path patterns and types that occur in each group's JSON, at any depth.

    `documents` must have `group_col`, a `skeleton`, and a `weight` giving the number of documents
    the row represents. For each pattern and type, the result has the node count, the number of
    documents containing it (in `doc_count_col`), and their share of the group as `presence`.

    Most documents share a skeleton with many others, so skeletons are deduplicated before they
    are flattened.
    """
    skeletons = materialize(
        documents.groupBy(group_col, "skeleton")
        .agg(*named_columns(weight="sum(weight)"))
        .select(group_col, "weight", json_nodes.to_cell("skeleton").alias("cell"))
        .withColumn("skeleton_id", monotonically_increasing_id())
    )
    counts = (
        _flatten_all_nodes(
            repartition_small_scan(skeletons), [group_col, "skeleton_id", "weight"]
        )
        .groupBy(group_col, "skeleton_id", "weight", "path", "dtype")
        .agg(*named_columns(nodes="count(*)"))
        .groupBy(group_col, col("path").alias("path_pattern"), "dtype")
        .agg(
            *named_columns(
                num_nodes="sum(nodes * weight)", **{doc_count_col: "sum(weight)"}
            )
        )
    )
    group_sizes = skeletons.groupBy(group_col).agg(
        *named_columns(group_size="sum(weight)")
    )
    joined = salted_lookup(counts, group_sizes, [group_col], spread_by=["path_pattern"])
    return joined.select(
        *counts.columns, *named_columns(presence=f"{doc_count_col} / group_size")
    )


def _flatten_all_nodes(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Return the path pattern and dtype of every node, at any depth."""
    cell = col("cell")
    passes = []
    pending = cells.withColumn("path", lit(""))
    while not passes or not pending.isEmpty():
        last_depth = (LEVELS_PER_PASS << len(passes)) - 1
        nodes = json_nodes.nodes(
            cell, last_depth, base_path=col("path"), number_elements=False
        )
        unexpanded_cell = when(
            (col("depth") == last_depth) & json_nodes.is_container(cell), cell
        )
        node_columns = named_columns(dtype=json_nodes.dtype(cell), cell=unexpanded_cell)
        flattened = pending.select(*keys, inline(nodes)).select(
            *keys, "path", *node_columns
        )
        passes.append(materialize(flattened))
        pending = passes[-1].filter(cell.isNotNull())
    return reduce(DataFrame.unionByName, passes)


def profile_endpoint_schemas(documents: DataFrame, responses: DataFrame) -> DataFrame:
    """Profile the root and endpoint schemas, counting a shared body once per repository."""
    endpoint_responses = look_up_requests(
        _count_endpoint_links(documents),
        responses,
        skeleton=json_nodes.skeleton("body"),
    )
    roots = documents.filter("doc IS NOT NULL").select(
        *named_columns(
            endpoint="'root'", skeleton=json_nodes.skeleton("doc"), weight="1L"
        )
    )
    skeletons = (
        endpoint_responses.filter("ok").select(*roots.columns).unionByName(roots)
    )
    return profile_schema(skeletons, "endpoint", "num_repos")


def profile_payload_schemas(events: DataFrame) -> DataFrame:
    """Profile the payload schema of each event type, counting duplicate events once."""
    skeleton = when(is_json(col("payload")), json_nodes.skeleton("payload"))
    skeletons = (
        evaluate_once(events.filter("type IS NOT NULL"), skeleton=skeleton)
        .filter("skeleton IS NOT NULL")
        .groupBy("type", "skeleton")
        .agg(count_distinct("event_id").alias("weight"))
    )
    return profile_schema(skeletons, "type", "num_events")


def endpoint_coverage(documents: DataFrame, responses: DataFrame) -> DataFrame:
    """Count, per endpoint, the roots with no link, a failed fetch, or an empty or non-empty body.

    A full page is probably followed by more pages, so counts derived from it are lower bounds.
    """
    fetched = look_up_requests(
        _count_endpoint_links(documents),
        responses,
        read_size,
        items="content.num_items",
    )
    fetched = fetched.withColumn("items", when(has_endpoint_shape(), col("items")))
    metric_conditions = {
        "num_repos": "true",
        "num_no_link": "url IS NULL",
        "num_failed": "url IS NOT NULL AND items IS NULL",
        "num_empty": "items = 0",
        "num_filled": "items > 0",
        "num_full_page": f"body_type = 'list' AND items >= {PAGE_SIZE}",
    }
    counts = fetched.groupBy("endpoint").agg(
        *named_columns(
            **{
                name: f"sum(if({condition}, weight, 0))"
                for name, condition in metric_conditions.items()
            }
        )
    )
    all_endpoints = single_column_table(documents.sparkSession, "endpoint", ENDPOINTS)
    return all_endpoints.join(counts, "endpoint", "left").fillna(0)


def _count_endpoint_links(documents: DataFrame) -> DataFrame:
    """Return each distinct endpoint link, with the number of roots containing it as `weight`."""
    links = extract_endpoint_links(documents, ENDPOINTS).groupBy("endpoint", "url")
    return materialize(links.agg(*named_columns(weight="count(*)")))
