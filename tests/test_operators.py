"""Check the skew-tolerant operators against naive single-machine reference implementations."""

import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from forgepulse.operators import graph, ranks, similarity
from forgepulse.operators.lookup import salted_lookup
from forgepulse.runtime import fallback_settings
from tests.slow_graphs import reference_components, reference_pagerank
from tests.support import assert_same_rows, parse_utc

EXTREME_VALUES = [
    -1e300,
    -2.5,
    -5e-324,
    0.0,
    5e-324,
    1.0,
    1.0001,
    1.0002,
    1.5,
    2.0,
    1e300,
]


def test_salted_lookup_distributes_hot_key_across_all_partitions(spark):
    requests_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, id, 1) AS key")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS found")
    with fallback_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = salted_lookup(requests_df, lookup_df, ["key"], spread_by=["id"])
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 1.5 * min(partition_sizes)
    assert len(partition_sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_same_rows(joined_df, requests_df.join(lookup_df, "key", "left"))


def test_inner_salted_lookup_preserves_all_matches_and_duplicates(spark):
    requests_df = spark.range(60).selectExpr("id % 20 AS id", "id % 4 AS key")
    lookup_df = spark.range(9).selectExpr("id % 3 AS key", "id AS found")
    joined_df = salted_lookup(
        requests_df, lookup_df, ["key"], spread_by=["id"], how="inner"
    )
    assert_same_rows(joined_df, requests_df.join(lookup_df, "key"))


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_salted_lookup_distributes_hot_key_without_aqe(spark, how):
    non_aqe_spark = spark.newSession()
    non_aqe_spark.conf.set("spark.sql.adaptive.enabled", "false")
    requests_df = non_aqe_spark.range(60_000).selectExpr("id", "id % 2 AS key")
    joined_df = salted_lookup(
        requests_df, non_aqe_spark.range(1).toDF("key"), ["key"], how=how
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 15_000


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    words_df = spark.range(200).selectExpr("string(id) AS word")
    numbered_rows = (
        ranks.add_row_numbers_by_range(words_df, [], ["word"])
        .orderBy("position")
        .collect()
    )
    assert [(row.position, row.word) for row in numbered_rows] == list(
        enumerate(sorted(map(str, range(200))))
    )


def test_ranks_and_medians_are_exact_across_value_buckets(spark):
    rng = Random(1)
    groups = {
        key: rng.choices(EXTREME_VALUES, k=rng.randint(1, 12)) for key in range(60)
    }
    groups[60] = [rng.gauss(0, 1) for _ in range(4000)]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, (61, None)], "key int, value double")

    medians = dict(ranks.compute_medians(df, ["key"], "value").collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}
    for row in ranks.compute_value_ranks(df, ["key"], "value").collect():
        sorted_values = sorted(groups[row.key])
        expected = (
            sorted_values.count(row.value),
            sorted_values.index(row.value),
            len(sorted_values),
        )
        assert (row.n, row.n_before, row.n_total) == expected


def test_time_gaps_span_bucket_boundaries_and_preserve_ties(spark):
    rng = Random(2)
    minutes = sorted(rng.choices(range(-300, 300), k=200) + [100_000])
    rows = [
        (1, parse_utc("1970-01-01") + timedelta(minutes=minute)) for minute in minutes
    ]
    df = spark.createDataFrame(
        [*rows, (2, parse_utc("2026-01-01"))], "key int, time timestamp"
    )
    gaps_df = ranks.compute_time_gaps(df, ["key"], "time").groupBy("gap").sum("n")
    assert dict(gaps_df.collect()) == Counter(
        (b - a) * 60_000_000 for a, b in pairwise(minutes)
    )


def test_hop_counts_fully_traverse_cyclic_graph(spark):
    edges = [(n, (n + 1) % 8) for n in range(8)] + [(0, 0), (0, 1), (1, 3), (50, 0)]
    edges_df = spark.createDataFrame(edges, "source int, target int")
    hops_df = graph.hop_counts(
        spark.createDataFrame([(0,), (0,), (99,)], "vertex int"), edges_df
    )
    assert dict(hops_df.collect()) == {
        0: 0,
        99: 0,
        1: 1,
        2: 2,
        3: 2,
        4: 3,
        5: 4,
        6: 5,
        7: 6,
    }


@pytest.mark.parametrize("edges_per_slice", [100, 10_000])
def test_connected_components_of_long_chain_star_and_isolated_vertices(
    spark, monkeypatch, edges_per_slice
):
    monkeypatch.setattr(graph, "EDGES_PER_SLICE", edges_per_slice)
    edges = [
        *pairwise(range(400)),
        *[(500, n) for n in range(501, 700)],
        (800, 801),
        (900, 900),
    ]
    components_df = graph.connected_components(
        spark.range(1000).toDF("vertex"), spark.createDataFrame(edges, "a long, b long")
    )
    vertices_by_component = defaultdict(set)
    for vertex, component in components_df.collect():
        vertices_by_component[component].add(vertex)
    assert set(map(frozenset, vertices_by_component.values())) == reference_components(
        range(1000), edges
    )


def test_splitting_high_degree_vertices_does_not_change_pagerank(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_SLICE", 4)
    rng = Random(3)
    pairs = [(rng.randrange(12), rng.randrange(9)) for _ in range(70)]
    weights = {pair: rng.randint(1, 50) for pair in pairs}
    rows = [(*pair, weight) for pair, weight in weights.items()]
    edges_df = spark.createDataFrame(rows, "a long, b long, weight long")
    actual = dict(graph.bipartite_rank(edges_df, iterations=3, damping=0.85).collect())
    assert actual == pytest.approx(
        reference_pagerank(weights, iterations=3, damping=0.85)
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(1)])
def test_find_similar_sets_matches_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "BLOCK_SIZE", 7)
    rng = Random(4)
    sets = [{0, *rng.sample(range(18), rng.randint(1, 12))} for _ in range(120)]
    sets += [sets[0]] * 30 + [sets[0] | {99}] * 10
    members = [
        (set_id, item) for set_id, items in enumerate(sets) for item in [*items, 0]
    ]
    expected = [
        {
            "set_a": a,
            "set_b": b,
            "num_shared": len(x & y),
            "jaccard": len(x & y) / len(x | y),
        }
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 3 and len(x & y) >= threshold * len(x | y)
    ]
    members_df = spark.createDataFrame(members, "set_id long, item long")
    assert_same_rows(
        similarity.find_similar_sets(members_df, threshold, min_size=3), expected
    )
