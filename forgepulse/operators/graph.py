"""Iterative graph algorithms. Intermediate results are saved to shared storage to truncate lineage."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit

from forgepulse.functions.columns import named_columns
from forgepulse.operators.lookup import bloom_might_contain, salted_lookup
from forgepulse.runtime import (
    cached,
    fallback_settings,
    local_settings,
    materialize,
    measure,
)

# Vertices with a higher degree than this (hubs) have their edges split across several tasks.
EDGES_PER_SLICE = 10_000

# Number of iterations between materializations, which bounds the size of the query plan.
STEPS_PER_PLAN = 5


def hop_counts(start_vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` from any start to each `vertex` reachable by (source, target) edges.

    The breadth-first search only uses edges whose target has outgoing edges, and drops each edge
    once it is traversed. Sink vertices are added with a single join at the end.
    """
    sources = edges.selectExpr("source AS target").distinct()
    candidates = edges.filter(bloom_might_contain(col("target"), sources))
    remaining_edges = salted_lookup(
        materialize(candidates), sources, ["target"], how="semi"
    )
    frontier = visited = start_vertices.select(
        *named_columns(source="vertex", hops="0")
    )
    for hops in count(1):
        flagged_edges = remaining_edges.join(frontier.distinct(), "source", "left")
        flagged_edges = materialize(
            flagged_edges.selectExpr("source", "target", "hops IS NOT NULL AS followed")
        )
        frontier = flagged_edges.filter("followed").select(
            *named_columns(source="target", hops=str(hops))
        )
        if frontier.isEmpty():
            break
        remaining_edges = flagged_edges.filter("NOT followed").drop("followed")
        visited = visited.unionByName(frontier)
        if hops % STEPS_PER_PLAN == 0:
            visited = materialize(visited)
    min_hops = materialize(
        visited.groupBy("source").agg(*named_columns(hops="min(hops)"))
    )
    successors = edges.join(min_hops, "source").select(
        *named_columns(source="target", hops="hops + 1")
    )
    return (
        min_hops.unionByName(successors)
        .groupBy("source")
        .min("hops")
        .toDF("vertex", "hops")
    )


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `vertex` with its connected `component` in the undirected graph of (a, b) edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every vertex merges into the
    neighbour with the lowest hash, itself included. The graph shrinks by a constant factor each
    round, so even a long chain takes a logarithmic number of rounds. Alternate rounds order by
    vertex ID instead of hash, which contracts a star centred on the smallest ID in one round.

    Each label is an arbitrary member of its component. Joins are salted to handle the skew from
    hubs and giant components.
    """
    label_mappings, may_be_skewed = [], []
    while True:
        undirected = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(undirected.distinct())
        if not (num_edges := edges.count()):
            break
        sort_key = (
            f"xxhash64({len(label_mappings)}, choice)"
            if len(label_mappings) % 2
            else "choice"
        )
        mapping = materialize(
            edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (vertex, choice)")
            .groupBy("vertex")
            .agg(*named_columns(leader=f"min_by(choice, {sort_key})"))
        )
        label_mappings.append(mapping)
        may_be_skewed.append(num_edges > EDGES_PER_SLICE)
        for endpoint in ("a", "b"):
            edges = _relabel_vertices(edges, endpoint, mapping, may_be_skewed[-1])

    # Compose the mappings in reverse, smallest first, so that the large ones are read only once.
    mapping_stack = [vertices.selectExpr("vertex", "vertex AS leader"), *label_mappings]
    for use_salting in reversed([False, *may_be_skewed][: len(label_mappings)]):
        next_mapping = mapping_stack.pop()
        mapping_stack[-1] = _relabel_vertices(
            mapping_stack[-1], "leader", next_mapping, use_salting
        )
        if len(mapping_stack) % STEPS_PER_PLAN == 1:
            mapping_stack[-1] = materialize(mapping_stack[-1])
    return mapping_stack[0].selectExpr("vertex", "leader AS component")


def _relabel_vertices(
    rows: DataFrame, column: str, mapping: DataFrame, use_salting: bool
) -> DataFrame:
    new_labels = mapping.selectExpr(f"vertex AS {column}", "leader AS _leader")
    join_fn = salted_lookup if use_salting else DataFrame.join
    joined = join_fn(rows, new_labels, [column], how="left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def bipartite_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank for the `a` vertices of distinct (a, b, weight) edges, as (vertex, score).

    Each iteration propagates scores to the `b` side and back in proportion to the positive weights.
    Edges are partitioned once per direction, with hubs salted; after that only scores are shuffled.
    """
    edges = materialize(edges)
    a_degrees = materialize(_compute_degrees(edges, "a"))
    weighted_edges = salted_lookup(
        edges, a_degrees, ["a"], spread_by=["b"], how="inner"
    )
    weighted_edges = salted_lookup(
        weighted_edges,
        _compute_degrees(edges, "b"),
        ["b"],
        spread_by=["a"],
        how="inner",
    )
    weighted_edges = materialize(weighted_edges)
    hub_flags = measure(
        weighted_edges, a_hubs="max(a_slices) > 1", b_hubs="max(b_slices) > 1"
    )

    uniform_score = 1 / max(a_degrees.count(), 1)
    scores = a_degrees.select(
        *named_columns(vertex="a", slices="a_slices", score=lit(uniform_score))
    )
    damped_score = (1 - damping) * uniform_score + damping * col("score")
    with (
        fallback_settings(edges.sparkSession, local_settings(edges.sparkSession)),
        cached(
            _build_transitions(weighted_edges, "a", "b", hub_flags.a_hubs)
        ) as a_to_b,
        cached(
            _build_transitions(weighted_edges, "b", "a", hub_flags.b_hubs)
        ) as b_to_a,
    ):
        for iteration in range(1, iterations + 1):
            scores = _spread(_spread(scores, a_to_b), b_to_a).withColumn(
                "score", damped_score
            )
            if iteration % STEPS_PER_PLAN == 0 or iteration == iterations:
                scores = materialize(scores)
    return scores.select("vertex", "score")


def _compute_degrees(edges: DataFrame, side: str) -> DataFrame:
    return edges.groupBy(side).agg(
        F.sum(col("weight").cast("double")).alias(f"{side}_weight"),
        ceil(F.count("*") / EDGES_PER_SLICE).alias(f"{side}_slices"),
    )


def _build_transitions(
    weighted_edges: DataFrame, source: str, target: str, has_hubs: bool
) -> DataFrame:
    """Partition edges for `_spread`. Salting costs an extra shuffle, so it is skipped without hubs."""
    edges = weighted_edges.select(
        *named_columns(
            vertex=source,
            slice=f"pmod(xxhash64({target}), {source}_slices)",
            share=f"weight / {source}_weight",
            target=target,
            target_slices=f"{target}_slices",
        )
    )
    if has_hubs:
        return edges.repartition("vertex", "slice")
    return edges.drop("slice").repartition("vertex")


def _spread(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    join_keys = ["vertex"]
    if "slice" in transitions.columns:
        scores = scores.selectExpr("*", "explode(sequence(0L, slices - 1)) AS slice")
        join_keys.append("slice")
    return (
        transitions.join(scores.hint("shuffle_hash"), join_keys)
        .groupBy(col("target").alias("vertex"))
        .agg(*named_columns(slices="max(target_slices)", score="sum(score * share)"))
    )
