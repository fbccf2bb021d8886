import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from forgepulse.llm import jobs, mixing
from tests.llm.corpora import (
    documents,
    sorted_tuples,
    edge_case_rows,
    write_corpus,
    split_words,
)

DOCS_SCHEMA = "doc_id long, text string, source string"


def targets(plan_df):
    return {row.source: row.target for row in plan_df.collect()}


def test_pivotal_rounding_preserves_total_and_inclusion_probabilities():
    rng = np.random.default_rng(2)
    sizes = np.array([9, 1, 4, 4, 30])
    probs = [0.1, 0.5, 0.9, 0.3, 0.6]
    outcomes = np.array(
        [mixing.pivotal_round(sizes, probs, rng.random(5)) for _ in range(8000)]
    )
    assert outcomes @ sizes == pytest.approx(sizes @ probs)
    assert (outcomes % 1 > 0).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probs, abs=0.02)


def test_shortfall_of_capped_sources_is_redistributed_by_weight(spark):
    sizes = {"B": 5, "a": 7, "é": 68, None: 20}
    docs_df = documents(
        spark, [(1, "w " * size, source) for source, size in sizes.items()], DOCS_SCHEMA
    )
    # B is capped at 15. `a` would get 21.25 of the other 85 words, so it is capped at 21, leaving 64.
    expected = {"B": 15, "a": 21, "é": 64 / 6, None: 64 * 5 / 6}
    assert targets(mixing.plan_mix(docs_df, (5, 2, 1))) == pytest.approx(expected)
    weights_df = spark.createDataFrame(
        [("a", 1), (None, 3), ("gone", 9)], "source string, weight int"
    )
    assert targets(mixing.plan_mix(docs_df, weights_df)) == {
        "B": 0,
        "a": 21,
        "é": 0,
        None: 60,
    }


def test_mix_is_deterministic_and_within_half_a_document_of_each_target(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 10)
    rng = random.Random(12)
    sources = ["hot"] * 4 + ["b", "c", None]
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(sources)) for i in range(900)]
    rows += [(doc_id, text, "odd") for doc_id, text in edge_case_rows()] + [
        (-1, None, "wordless")
    ]
    docs_df = documents(spark, rows, DOCS_SCHEMA)
    plan = mixing.plan_mix(docs_df, (5, 2, 1)).collect()
    assert sorted_tuples(row[:3] for row in plan) == sorted_tuples(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    )
    for source in set(sources):
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 20
        )
        rate = source_rows[0].target / source_rows[0].source_size
        assert all(
            abs(row.copies - rate) < 1 if row.size else row.copies == 0
            for row in source_rows
        )

    mixed_df = mixing.mix_sources(docs_df.repartition(5), (5, 2, 1))
    assert sorted(mixed_df.columns) == sorted(docs_df.columns)
    assert Counter(
        (row.doc_id, row.copy_number) for row in mixed_df.collect()
    ) == Counter(
        (row.doc_id, copy_idx + 1) for row in plan for copy_idx in range(row.copies)
    )


def test_source_of_duplicate_rows_meets_target(spark):
    rows = [(None, "w w", source, i) for source in ("a", None) for i in range(1000)]
    docs_df = documents(spark, rows, f"{DOCS_SCHEMA}, serial int")
    plan_counts = Counter(
        (row.source, row.copies) for row in mixing.plan_mix(docs_df, (1, 4)).collect()
    )
    assert plan_counts == {("a", 0): 600, ("a", 1): 400, (None, 1): 400, (None, 2): 600}
    mixed = (
        mixing.mix_sources(docs_df, (1, 4))
        .select("source", "copy_number", "serial")
        .collect()
    )
    assert Counter(row[:2] for row in mixed) == {
        ("a", 1): 400,
        (None, 1): 1000,
        (None, 2): 600,
    }
    assert len(set(mixed)) == len(mixed)


def test_empty_corpus_returns_empty_plan(spark):
    assert mixing.plan_mix(documents(spark, [], DOCS_SCHEMA), (1,)).collect() == []


def reference_targets(sizes):
    """Allocate targets by weight, repeatedly capping sources and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sorted_sources, cycle(jobs.SOURCE_WEIGHTS))), {}
    while True:
        words_per_weight = Fraction(
            sizes.total() - sum(capped.values()), sum(weights.values())
        )
        over_cap = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        capped |= {source: 3 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def test_job_meets_reference_targets(spark, tmp_path):
    rng = random.Random(5)
    sources = rng.choices(["B", "a", "b", "c", "é"], [1, 30, 10, 3, 5], k=300)
    rows = [
        (i, "word " * rng.randrange(400), source) for i, source in enumerate(sources)
    ]
    rows += [(doc_id, text, None) for doc_id, text in edge_case_rows()]
    sizes = sum(
        (Counter({source: len(split_words(text))}) for _, text, source in rows),
        Counter(),
    )
    plan_df = jobs.source_mix(
        spark, write_corpus(tmp_path, documents=documents(spark, rows, DOCS_SCHEMA))
    )
    actual = plan_df.collect()
    assert len(actual) == len(rows)
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in actual)
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in actual if row.source_size == sizes[source]]
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
