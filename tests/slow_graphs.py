"""Pure-Python reference implementations of the graph algorithms, used to verify Spark results."""

from collections import Counter


def reference_components(vertices, edges):
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def reference_pagerank(edge_weights, iterations, damping):
    src_totals, dst_totals = Counter(), Counter()
    for (src, dst), weight in edge_weights.items():
        src_totals[src] += weight
        dst_totals[dst] += weight
    scores = dict.fromkeys(src_totals, 1 / len(src_totals))
    for _ in range(iterations):
        dst_scores = Counter()
        for (src, dst), weight in edge_weights.items():
            dst_scores[dst] += scores[src] * weight / src_totals[src]
        scores = dict.fromkeys(src_totals, (1 - damping) / len(src_totals))
        for (src, dst), weight in edge_weights.items():
            scores[src] += damping * dst_scores[dst] * weight / dst_totals[dst]
    return scores
