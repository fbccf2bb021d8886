import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forgepulse.llm import blocks, jobs, repeated_spans
from forgepulse.llm.burrows_wheeler import prefix_classes
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sorted_tuples,
    edge_case_rows,
    prose,
    write_corpus,
)


def reference_span_removal(rows, length):
    texts = [
        (np.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank = {}
    for rank, text in sorted(texts):
        for start in range(len(text) - length + 1):
            first_rank.setdefault(text[start : start + length], rank)
    for (doc_id, _), (rank, text) in zip(rows, texts):
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_rank[text[start : start + length]] < rank:
                mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, removed in zip(text, mask) if not removed
        )


def run_span_removal(spark, rows, length):
    actual = repeated_spans.remove_repeated_spans(
        documents(spark, rows), length
    ).collect()
    return sorted_tuples(
        (x.doc_id, x.n_bytes, list(map(tuple, x.removed)), x.kept) for x in actual
    )


def corpus_with_repeats():
    rng = random.Random(1)
    original = prose(rng, 150)
    boilerplate = prose(rng, 14)
    texts = [original] * 5 + [apply_random_edits(rng, original, 4) for _ in range(40)]
    texts += [f"{prose(rng, 9)} {boilerplate} {prose(rng, 9)}" for _ in range(60)]
    texts += [prose(rng, 40, "ab") for _ in range(20)] + [
        "la " * 500,
        "z" * 49,
        "z" * 50,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -5)) + edge_case_rows()


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1),
    st.integers(1, 9),
    st.integers(1, 40),
)
def test_positions_share_class_iff_prefixes_match(pattern, repeats, length):
    text = bytes(pattern * repeats + pattern[::2])
    cyclic_text = text * (length + 1)
    classes = prefix_classes(np.frombuffer(text, np.uint8), length).tolist()
    prefixes = [cyclic_text[start : start + length] for start in range(len(text))]
    assert len(set(classes)) == len(set(prefixes)) == len(set(zip(classes, prefixes)))


def test_keeps_first_occurrence_and_respects_document_boundaries(spark):
    rows = [(1, "abcdabcd"), (2, "ef"), (3, "xbcdaycdef"), (0, "ycde")]
    assert run_span_removal(spark, rows, 4) == [
        (0, 4, [], b"ycde"),
        (1, 8, [], b"abcdabcd"),
        (2, 2, [], b"ef"),
        (3, 10, [(1, 9)], b"xf"),
    ]


@pytest.mark.parametrize("length", [2, 11, 50])
def test_span_removal_matches_reference(spark, length):
    rows = corpus_with_repeats()
    assert run_span_removal(spark, rows, length) == sorted_tuples(
        reference_span_removal(rows, length)
    )


@pytest.mark.parametrize("fan_out", [3, blocks.MAX_FAN_OUT])
def test_skewed_anchors_and_small_shards_do_not_change_results(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(repeated_spans, "SHARD_LEVELS", np.array([1, 2, 3]))
    monkeypatch.setattr(repeated_spans, "SHARD_BITS", 9)
    monkeypatch.setattr(repeated_spans, "INDEX_BYTES", 2000)
    monkeypatch.setattr(repeated_spans, "SLICE_BYTES", 777)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    rows = corpus_with_repeats()
    assert run_span_removal(spark, rows, 50) == sorted_tuples(
        reference_span_removal(rows, 50)
    )


def test_hot_window_is_deduplicated_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "SHARD_LEVELS", np.array([1, 2, 3]))
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 6)
    level_dfs = []
    original_in_shards = repeated_spans._in_shards

    def spy_in_shards(*args):
        level_dfs.append(original_in_shards(*args))
        return level_dfs[-1]

    monkeypatch.setattr(repeated_spans, "_in_shards", spy_in_shards)
    rows = [(i, prose(random.Random(4), 12)) for i in range(300)]
    assert run_span_removal(spark, rows, 50) == sorted_tuples(
        reference_span_removal(rows, 50)
    )
    assert len(level_dfs) == 2
    for level_df in level_dfs:
        shards = level_df.filter("shard < 0").groupBy("shard").count().collect()
        assert 0 < max(shard["count"] for shard in shards) <= 6


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert run_span_removal(spark, rows, 50) == list(reference_span_removal(rows, 50))


def test_texts_are_shuffled_once(spark):
    result_df = repeated_spans.remove_repeated_spans(
        documents(spark, [(1, "a" * 60), (2, "a" * 60)])
    )
    result_df.collect()
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_job_reports_sizes_and_digests_for_edge_case_rows(spark, tmp_path):
    rows = edge_case_rows()
    report_df = jobs.repeated_span_report(
        spark, write_corpus(tmp_path, documents=documents(spark, rows))
    )
    assert sorted_tuples(report_df.collect()) == sorted_tuples(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_span_removal(rows, 50)
    )
