import random

import numpy as np
import pyarrow as pa
import pytest

from forgepulse.llm import jobs, language_id
from forgepulse.llm.arrays import pack
from forgepulse.llm.byte_cnn import WINDOW_BYTES, ByteNetwork
from tests.llm.corpora import documents, edge_case_rows, prose

DOCS_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"aa": "abcdeéfgh", "bb": "mnopqrs", "cc": "абвгдеж"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    languages = ["aa"] * 300 + ["bb"] * 20 + ["cc"] * 3
    rows = [
        (doc_id, prose(rng, 30, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [(None, None, "aa"), (1, "123", "dd"), (2, "unlabelled", None)]
    return language_id.train_language_model(
        documents(spark, rows, DOCS_SCHEMA), 30, steps=80
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork.random(3, (1, 3), 4, rng)
    windows = rng.integers(97, 123, (5, WINDOW_BYTES), np.uint8)
    labels = np.array([0, 1, 2, 0, 1])
    texts = pack(windows.ravel(), WINDOW_BYTES * np.arange(6))

    def compute_loss():
        return -np.log(network.classify(texts)[np.arange(5), labels]).mean()

    for i, param in enumerate(network.parameters):
        gradient = network.gradients(windows.T, labels)[i]
        base_loss = compute_loss()
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        param[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[max_index], rel=0.05
        )


def test_batched_inference_matches_reference_forward_pass():
    rng = np.random.default_rng(1)
    network = ByteNetwork.random(3, (1, 3), 4, rng)

    def compute_weighted_probs(window):
        padded = window.ljust(WINDOW_BYTES)
        feature_maps = [
            [
                sum(taps[byte] for taps, byte in zip(kernel, padded[start:]))
                for start in starts
            ]
            for kernel in network.kernels
            for starts in [range(WINDOW_BYTES - len(kernel) + 1)]
        ]
        pooled = np.concatenate(
            [np.max(feature_map, axis=0).clip(0) for feature_map in feature_maps]
        )
        exp_logits = np.exp(pooled @ network.weights + network.biases)
        return len(window) * exp_logits / exp_logits.sum()

    texts = [rng.bytes(size) for size in (1, 64, 65, 9000)]
    for text, actual in zip(texts, network.classify(pa.array(texts))):
        windows = [
            text[start : start + WINDOW_BYTES]
            for start in range(0, len(text), WINDOW_BYTES)
        ]
        assert actual == pytest.approx(
            sum(map(compute_weighted_probs, windows)) / len(text), rel=1e-5
        )


def test_tie_resolves_to_first_language():
    network = ByteNetwork.random(2, (1,), 1, np.random.default_rng(0))
    network.weights[:] = 0
    prediction = language_id.LanguageModel(["aa", "bb"], network).predict(
        pa.array(["text"])
    )
    assert (prediction["lang_pred"][0], prediction["score"][0]) == ("aa", 0.5)


def test_training_samples_all_sections_of_long_texts(spark):
    rng = random.Random(10)
    section_alphabets = {
        "aa": ["abc", "def", "ghi", "jkl"],
        "bb": ["mno", "pqr", "stu", "vwx"],
    }
    rows = [
        (1, " ".join(prose(rng, 2000, alphabet) for alphabet in alphabets), lang)
        for lang, alphabets in section_alphabets.items()
    ]
    trained_model = language_id.train_language_model(
        documents(spark, rows, DOCS_SCHEMA), steps=80
    )
    for lang, alphabets in section_alphabets.items():
        predictions = trained_model.predict(
            pa.array([prose(rng, 30, alphabet) for alphabet in alphabets])
        )
        assert (
            set(predictions["lang_pred"]) == {lang} and predictions["score"].min() > 0.9
        )


def test_small_sample_keeps_rare_languages(model):
    assert model.languages == list(ALPHABETS)


def test_prediction_uses_entire_text(spark, model):
    rng = random.Random(8)
    rows = [
        (1, prose(rng, 2000, ALPHABETS["aa"]) + " " + prose(rng, 8000, ALPHABETS["bb"]))
    ]
    prediction = language_id.identify_languages(documents(spark, rows), model).first()
    assert (prediction.lang_pred, prediction.score) == (
        "bb",
        pytest.approx(0.8, abs=0.05),
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rng = random.Random(9)
    segments = [
        prose(rng, 900, alphabet).encode()[:3000] for alphabet in ALPHABETS.values()
    ]
    mixed_language_text = b" ".join(segments).decode(errors="ignore")
    docs = documents(
        spark, [*edge_case_rows(), (1, "12 + 3"), (2, mixed_language_text)]
    )
    predictions = language_id.identify_languages(docs, model).collect()
    assert len(predictions) == docs.count()
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (0 < row.score <= 1)
    identified_df = language_id.keep_identified(docs, model)
    assert identified_df.columns == docs.columns
    assert {row.doc_id for row in identified_df.collect()} & {
        1,
        2,
        10_000,
        10_002,
        10_008,
    } == {10_008}


def test_handles_empty_training_set(spark):
    empty_df = documents(spark, [], DOCS_SCHEMA)
    model = language_id.train_language_model(empty_df)
    assert language_id.identify_languages(empty_df, model).collect() == []
    predictions = language_id.identify_languages(documents(spark, [(1, "a")]), model)
    assert predictions.first().lang_pred == "und"
    assert (
        language_id.keep_identified(
            documents(spark, [(1, "a"), (2, None)]), model
        ).count()
        == 2
    )


def test_held_out_accuracy(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    predictions = jobs.document_languages(spark, corpus_dir).filter("held_out")
    rows = predictions.join(
        jobs.read_table(spark, corpus_dir, "documents"), "doc_id"
    ).collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows)
