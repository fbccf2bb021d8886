import random
import re
from contextlib import redirect_stdout
from fractions import Fraction
from io import StringIO
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forgepulse.llm import jaccard_join, jobs
from forgepulse.llm.prefix_tree import DisjointSets, PrefixTree
from forgepulse.runtime import fallback_settings
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sorted_tuples,
    split_lowercase_words,
    edge_case_rows,
    prose,
    write_corpus,
)


def reference_components(sets, threshold):
    components = [{member} for member in range(len(sets))]
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return components


def reference_groups(rows, width, threshold):
    def build_shingles(words):
        starts = range(max(1, len(words) - width + 1))
        return {tuple(words[start : start + width]) for start in starts if words}

    sets = [build_shingles(split_lowercase_words(text)) for _, text in rows]
    for (doc_id, _), shingles, group in zip(
        rows, sets, reference_components(sets, Fraction(threshold))
    ):
        ids = {rows[member][0] for member in group} - {None}
        yield doc_id, len(shingles), min(ids, default=None), len(group)


def collect_groups(spark, rows, width=5, threshold=0.75):
    groups_df = jaccard_join.find_near_duplicate_groups(
        documents(spark, rows), width, threshold
    )
    return sorted_tuples(groups_df.collect())


def corpus_with_duplicates():
    rng = random.Random(2)
    original = prose(rng, 120)
    template = prose(rng, 80)
    chain = [prose(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [original] * 4
        + [apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(50)]
        + chain
    )
    texts += [f"{template} {prose(rng, rng.randint(5, 30))}" for _ in range(30)]
    texts += ["Two  Words", "two\nwords", "É", "é", "a b c d", "a b c d e"]
    rng.shuffle(texts)
    return list(enumerate(texts)) + edge_case_rows()


@given(
    st.lists(
        st.tuples(st.frozensets(st.integers(0, 8), min_size=1), st.integers(0, 2))
    ),
    st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
def test_prefix_tree_components_match_brute_force(members, threshold):
    disjoint_sets = DisjointSets(range(len(members)))
    tree = PrefixTree(threshold, disjoint_sets)
    sets = []
    for member, (shared, num_unique) in enumerate(members):
        sets.append(shared | {(member, i) for i in range(num_unique)})
        for operation in (tree.link, tree.insert):
            operation(member, sum(1 << rank for rank in shared), len(sets[-1]))
    roots = [disjoint_sets.find(member) for member in range(len(sets))]
    components = [
        {other for other, other_root in enumerate(roots) if other_root == root}
        for root in roots
    ]
    assert components == reference_components(sets, threshold)


def test_similarity_threshold_is_inclusive(spark):
    rows = [(7, "a b c d e f g h"), (3, "A b c d e f g"), (9, "a b c d e f")]
    assert collect_groups(spark, rows) == [(3, 3, 3, 2), (7, 4, 3, 2), (9, 2, 9, 1)]


def test_groups_match_brute_force(spark):
    rows = corpus_with_duplicates()
    assert collect_groups(spark, rows) == sorted_tuples(reference_groups(rows, 5, 0.75))


def test_splitting_candidate_groups_into_chunks_preserves_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PIECE_SETS", 3)
    rng = random.Random(3)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(5, 9))) for _ in range(120)
    ]
    rows = list(enumerate(texts))
    assert collect_groups(spark, rows, width=1) == sorted_tuples(
        reference_groups(rows, 1, 0.75)
    )


def test_link_counts_match_brute_force_across_chunks_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PIECE_SETS", 8)
    rng = random.Random(4)
    texts = [" ".join(rng.sample("abcdefghij", rng.randint(6, 9))) for _ in range(50)]
    rows = list(enumerate([*texts, *texts[:5] * 2, None, "", "alone", "x y", "y x"]))
    sets = [set(split_lowercase_words(text)) for _, text in rows]
    expected = [
        sum(len(a & b) >= 0.75 * len(a | b) for b in sets) - 1 if a else 0 for a in sets
    ]
    actual = jaccard_join.count_links(documents(spark, rows), width=1).collect()
    assert sorted(map(tuple, actual)) == list(enumerate(expected))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_words(spark, rows):
    assert collect_groups(spark, rows) == [(doc_id, 0, doc_id, 1) for doc_id, _ in rows]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(
        spark, [(2, "a b"), (1, "A B"), (1, "A B"), (None, "a b"), (3, ""), (4, "")]
    )
    deduped_df = jaccard_join.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 4]


def test_deduplication_shuffles_text_once_when_broadcast_is_disabled(spark):
    docs = documents(spark, [(1, "a b")] * 50 + [(2, "a b"), (3, "c d")])
    with fallback_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = jaccard_join.drop_near_duplicates(docs)
        with redirect_stdout(StringIO()) as plan:
            deduped_df.explain("formatted")
        assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]
    exchanges = re.findall(r"\) Exchange\nInput.*", plan.getvalue())
    text_exchanges = [
        exchange
        for exchange in exchanges
        if re.search(r"\b(text|row|valueSet)#", exchange)
    ]
    assert len(text_exchanges) == 1, plan.getvalue()


def test_job_matches_brute_force_on_edge_cases(spark, tmp_path):
    actual = jobs.near_duplicates(
        spark, write_corpus(tmp_path, documents=documents(spark, edge_case_rows()))
    )
    assert sorted_tuples(actual.collect()) == sorted_tuples(
        reference_groups(edge_case_rows(), 5, 0.75)
    )
