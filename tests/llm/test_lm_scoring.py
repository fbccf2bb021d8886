import random
from collections import Counter
from math import isfinite, log10
from zlib import crc32

import numpy as np
import pytest

from forgepulse.llm import arrays, jobs, lm_scoring, maxent
from tests.llm.corpora import (
    documents,
    split_lowercase_words,
    edge_case_rows,
    prose,
    write_corpus,
)

DOCS_SCHEMA = "doc_id long, text string, held_out boolean"


def trained_model(symbols, offsets):
    model = maxent.MaxEntModel.from_prior(np.arange(1, 10) / 45, hash_bits=6)
    counts = np.zeros((2, *model.factors.shape), np.float32)
    model.count_features(symbols, offsets, counts)
    return (
        model,
        counts,
        model.updated(np.arange(len(model.factors)), *counts, rate=0.4),
    )


def test_sequence_probabilities_sum_to_one():
    *_, model = trained_model(
        np.tile(np.array([1, 5, 8, 5], np.uint16), 50), np.array([0, 200])
    )
    sequences = np.indices((9, 9, 9), np.uint16).reshape(3, -1).T
    log_probs = model.log10_probabilities(
        sequences.ravel(), 3 * np.arange(len(sequences) + 1)
    )
    assert (10**log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_feature_count_gradient_matches_finite_difference(monkeypatch):
    monkeypatch.setattr(maxent, "SLICE_SYMBOLS", 7)
    symbols = np.random.default_rng(0).integers(9, size=40, dtype=np.uint16)
    offsets = [0, 9, 40]
    model, (observed, expected), _ = trained_model(symbols, np.array(offsets))
    baseline = model.log10_probabilities(symbols, np.array(offsets)).sum()
    weight_idx = np.unravel_index((observed - expected).argmax(), observed.shape)
    model.factors[weight_idx] *= np.exp(0.01)
    delta = (
        model.log10_probabilities(symbols, np.array(offsets)).sum() - baseline
    ) * np.log(10)
    assert delta / 0.01 == pytest.approx((observed - expected)[weight_idx], rel=0.02)


def reference_counts_and_scores(model, sequences):
    """Compute feature counts and scores one symbol at a time from the model definition."""
    counts = np.zeros((2, *model.factors.shape))
    scores = np.zeros(len(sequences))
    for seq_idx, sequence in enumerate(sequences):
        for position, symbol in enumerate(sequence):
            class_id, member = divmod(symbol, len(model.prior))
            context = [class_id, *reversed(sequence[:position]), *[maxent.BOUNDARY] * 3]
            context = {**dict(enumerate(context)), maxent.PREVIOUS_CELL: context[1]}
            for features, prior, target in [
                (maxent.CLASS_FEATURES, model.prior.sum(axis=1), class_id),
                (maxent.MEMBER_FEATURES, model.prior[class_id], member),
            ]:
                rows = [
                    reference_row_index(feature, context, 2**model.hash_bits)
                    for feature in features
                ]
                odds = prior * model.factors[rows].prod(axis=0)
                counts[0, rows, target] += 1
                counts[1, rows] += odds / odds.sum()
                scores[seq_idx] += log10(odds[target] / odds.sum())
    return counts, scores


def reference_row_index(feature, context, table_size):
    first_value = context[feature[0]] if len(feature) > 1 else 0
    hashed = (first_value * int(arrays.ODD_MULTIPLIER) >> 32) + context[feature[-1]]
    return maxent.FEATURES.index(feature) * table_size + hashed % table_size


@pytest.mark.parametrize(
    "sizes", [(7, 5, 2, 2), (300, 64, 16, 3), (1000, 1000, 1000, 32)]
)
def test_counts_and_scores_are_independent_of_batch_sizes(monkeypatch, sizes):
    names = ("SLICE_SYMBOLS", "STRETCH_SYMBOLS", "BATCH_SYMBOLS", "BUNDLE_SIZE")
    for name, size in zip(names, sizes):
        monkeypatch.setattr(maxent, name, size)
    rng = random.Random(6)
    sequences = [rng.choices(range(9), k=size) for size in (1, 2, 150, 1, 1, 3, 90)] + [
        [4] * 200
    ]
    symbols = np.concatenate(sequences).astype(np.uint16)
    offsets = arrays.lengths_to_offsets([len(sequence) for sequence in sequences])
    *_, model = trained_model(symbols, offsets)
    counts = np.zeros((2, *model.factors.shape), np.float32)
    model.count_features(symbols, offsets, counts)
    expected_counts, expected_scores = reference_counts_and_scores(model, sequences)
    assert counts == pytest.approx(expected_counts, rel=1e-4)
    assert model.log10_probabilities(symbols, offsets) == pytest.approx(
        expected_scores, rel=1e-4
    )


@pytest.mark.parametrize("frequent_tokens", [5, 100_000])
def test_counts_and_base_scores_match_reference(spark, monkeypatch, frequent_tokens):
    monkeypatch.setattr(lm_scoring, "MAX_FREQUENT_TOKENS", frequent_tokens)
    rng = random.Random(4)
    rows = [
        (i, prose(rng, 40, "abÉAé"), rng.choice([True, False, None])) for i in range(40)
    ]
    rows += [(doc_id, text, False) for doc_id, text in edge_case_rows()]
    doc_tokens = [[*split_lowercase_words(text), None] for _, text, _ in rows]
    counts = Counter(
        token for row, tokens in zip(rows, doc_tokens) if not row[2] for token in tokens
    )
    total = counts.total()
    expected = [
        (
            sum(
                log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
            repr(
                (
                    doc_id,
                    bool(held_out),
                    len(tokens),
                    sum(x in counts for x in tokens),
                    total,
                )
            ),
        )
        for (doc_id, _, held_out), tokens in zip(rows, doc_tokens)
    ]
    actual = lm_scoring.score_corpus(
        documents(spark, rows, DOCS_SCHEMA), 4, 6, steps=1
    ).collect()
    assert all(isfinite(row.score) and row.score < 0 for row in actual)
    assert sorted(
        (repr(row[:5]), round(row.base_score, 5)) for row in actual
    ) == sorted((row_repr, round(score, 5)) for score, row_repr in expected)


def test_ordered_held_out_text_outscores_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(5)
    phrases = [prose(rng, 5) for _ in range(8)]
    texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(101)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 150))
    rows = [(i, text, i == 0) for i, text in enumerate(texts)] + [
        (-1, shuffled_text, True)
    ]
    scores_df = lm_scoring.score_corpus(
        documents(spark, rows, DOCS_SCHEMA), 8, 10, steps=3
    )
    shuffled_row, ordered_row = scores_df.filter("held_out").orderBy("doc_id").collect()
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < 2 * ordered_row.score


@pytest.mark.parametrize("rows", [[], [(1, "only held out", True), (2, None, True)]])
def test_empty_training_set_gives_uniform_scores(spark, rows):
    actual = lm_scoring.score_corpus(
        documents(spark, rows, DOCS_SCHEMA), 4, 6, steps=1
    ).collect()
    assert [(x.n_known, x.train_tokens, x.base_score) for x in actual] == [
        (0, 0, 0)
    ] * len(rows)
    assert all(
        row.score == pytest.approx(row.n_tokens * log10(1 / 4)) for row in actual
    )


def test_branch_probabilities_start_at_prior_and_sum_to_one_after_training():
    # Cells 7 and 8 are branches with 61 and 3 symbols, respectively.
    branches = maxent.Branches.from_runs(
        *np.array([[7, 7, 7, 8], [1, 4, 56, 3], [1, 9, 2, 5]])
    )
    symbols = np.array([*range(7), *range(7, 129, 2), 8, 10, 12])
    masses = np.array([10] * 7 + [1] + [9] * 4 + [2] * 56 + [5] * 3)
    model = maxent.MaxEntModel.from_prior(
        np.array([10] * 7 + [149, 15]) / 234, 8, branches
    )
    unigram_log_probs = model.log10_probabilities(symbols, np.arange(len(symbols) + 1))
    assert 10**unigram_log_probs == pytest.approx(masses / 234, rel=1e-5)

    counts = np.zeros((2, *model.factors.shape), np.float32)
    model.count_features(np.tile([125, 127, 9, 12], 50), np.array([0, 200]), counts)
    model = model.updated(np.arange(len(model.factors)), *counts, rate=0.4)
    pairs = np.stack(np.meshgrid(symbols, symbols), axis=-1).ravel()
    log_probs = model.log10_probabilities(pairs, np.arange(0, len(pairs) + 1, 2))
    assert (10**log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_distinguishes_words_with_same_suffix_whether_frequent_or_rare(
    spark, monkeypatch
):
    rng = random.Random(7)
    pairs = [f"a{number}ing b{number}ing" for number in range(100, 160)]
    rows = [(i, " ".join(rng.sample(pairs, len(pairs))), False) for i in range(60)]
    rows += [(-1, "a150ing b150ing a151ing b151ing", True)]
    rows += [(-2, "a150ing b151ing a151ing b150ing", True)]

    def compute_held_out_scores():
        scores_df = lm_scoring.score_corpus(
            documents(spark, rows, DOCS_SCHEMA), 4, 12, steps=2
        )
        return [
            row.score
            for row in scores_df.filter("held_out").orderBy("doc_id").collect()
        ]

    swapped_score, matched_score = compute_held_out_scores()
    assert matched_score > swapped_score + 0.5
    monkeypatch.setattr(lm_scoring, "MAX_FREQUENT_TOKENS", 5)
    assert compute_held_out_scores() == pytest.approx([swapped_score, matched_score])


def test_frequent_tokens_skip_join_even_if_long_or_unseen_in_training(
    spark, monkeypatch
):
    joined_tokens = []
    original_rare_tokens = lm_scoring._rare_tokens

    def spy_rare_tokens(encoded_df, vocabulary):
        joined_tokens.extend(
            token for row in encoded_df.collect() for token in row.rare if token
        )
        return original_rare_tokens(encoded_df, vocabulary)

    monkeypatch.setattr(lm_scoring, "MAX_FREQUENT_TOKENS", 4)
    monkeypatch.setattr(lm_scoring, "_rare_tokens", spy_rare_tokens)
    long_token = "x" * 500
    similar_token = "x" * 250 + "y" + "x" * 249
    rows = [
        (1, f"{long_token} " * 50 + "once", False),
        (2, f"unseen {similar_token} " * 50 + "once", True),
    ]
    scores_df = lm_scoring.score_corpus(
        documents(spark, rows, DOCS_SCHEMA), 4, 6, steps=1
    )
    assert [row.n_known for row in scores_df.orderBy("doc_id").collect()] == [52, 2]
    assert joined_tokens == ["once", "once"]


def test_rejects_weights_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too large"):
        lm_scoring.score_corpus(documents(spark, [], DOCS_SCHEMA), hash_bits=20)


def test_job_holds_out_edge_case_rows_by_doc_id_hash(spark, tmp_path):
    rows = edge_case_rows()
    scores_df = jobs.language_model_scores(
        spark, write_corpus(tmp_path, documents=documents(spark, rows))
    )
    held_out_ids = {
        doc_id for doc_id, _ in rows if doc_id and crc32(b"%d" % doc_id) % 7 == 2
    }
    total = sum(
        len(split_lowercase_words(text)) + 1
        for doc_id, text in rows
        if doc_id not in held_out_ids
    )
    expected = {(doc_id, doc_id in held_out_ids, total) for doc_id, _ in rows}
    assert held_out_ids
    assert (
        set(scores_df.select("doc_id", "held_out", "train_tokens").collect())
        == expected
    )


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    held_out_df = jobs.language_model_scores(spark, str(data_root / "sf0.1")).filter(
        "held_out"
    )
    n_tokens, base_score, score = (
        held_out_df.groupBy().sum("n_tokens", "base_score", "score").first()
    )
    assert score / n_tokens > base_score / n_tokens + 0.37
