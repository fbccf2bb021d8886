"""Toxicity scoring tests. All abusive words and sentences here are synthetic test data."""

import random
from math import exp, prod

import pyarrow as pa
import pytest

from forgepulse.llm import jobs, toxicity
from forgepulse.llm.abuse_grammar import STAGES, Symbol
from forgepulse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from forgepulse.llm.transducers import Arc, Transducer
from tests.llm.corpora import documents, edge_case_rows, prose

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def built_in():
    return ToxicityModel()


def test_composition_matches_running_transducers_sequentially():
    parity = Transducer.build(
        0, lambda state, bit: Arc(state ^ bit, state ^ bit, ("one",) * bit), [0, 1]
    )
    delay = Transducer.build(
        0, lambda prev_bit, bit: Arc(bit, prev_bit, ("odd",) * bit), [0, 1]
    )
    bits = random.Random(0).choices([0, 1], k=50)
    parity_arcs = list(parity.run(bits))
    delay_arcs = delay.run(arc.output for arc in parity_arcs)
    expected = [
        (b.output, a.weight + b.weight) for a, b in zip(parity_arcs, delay_arcs)
    ]
    assert [arc[1:] for arc in parity.compose(delay).run(bits)] == expected


@pytest.mark.parametrize(
    ("text", "patterns", "toxic"),
    [
        ("You are an IDIOT!", ["insult targeted"], True),
        ("You are not an idiot.", ["insult targeted negated"], False),
        ("No, you idiot", ["insult targeted"], True),
        ("I am not sure. What a total moron", ["insult intensified"], True),
        ("The troll wrote that you are scum", ["insult targeted reported"], False),
        ("It read “Go away. Loser.” Sad.", ["insult reported"], False),
        ('"Go away." You loser', ["insult targeted"], True),
        ("I’ll kill you", ["threat targeted"], True),
        ("I will never hurt you", ["threat negated targeted"], False),
        ("This will kill the process", ["threat"], False),
        (
            "I told you, you are a worthless idiot",
            ["insult targeted insult targeted"],
            True,
        ),
        ("She said, you are scum", ["insult targeted reported"], False),
        ("They will beat them in the final", ["threat foretold targeted"], False),
        ("They should die", ["threat targeted"], True),
        ("Kill the process; die Katze", [], False),
        ("", [], False),
    ],
)
def test_clauses_are_scored_in_context(built_in, text, patterns, toxic):
    result = built_in.predict(pa.array(["You", text, "you"]))
    assert [" ".join(clause[1:]) for clause in result["clauses"][1]] == patterns
    assert (result["score"] >= 0.5).tolist() == [False, toxic, False]


def test_batched_scores_match_word_by_word_reference(built_in):
    def reference_score(words):
        states, clause_logits, features = [start for start, _ in STAGES], [], []
        for word in [*words, "."]:
            symbol = built_in.lexicon.get(word, Symbol.OTHER)
            for stage, (_, rule) in enumerate(STAGES):
                states[stage], symbol, arc_features = rule(states[stage], symbol)
                features += arc_features
            if features and symbol == Symbol.CLAUSE_END:
                clause_logits.append(
                    sum(built_in.weights[name] for name in ["clause", *features])
                )
                features = []
        return 1 - (1 - built_in.background) * prod(
            1 / (1 + exp(logit)) for logit in clause_logits
        )

    rng = random.Random(3)
    vocabulary = [*built_in.lexicon, *["filler", ",", "."] * 8]
    texts = [rng.choices(vocabulary, k=rng.randrange(15)) for _ in range(2000)]
    actual = built_in.predict(pa.array([" ".join(words) for words in texts]))["score"]
    assert actual == pytest.approx([reference_score(words) for words in texts])


def test_learns_unknown_insults_and_their_inflections(spark):
    rng = random.Random(6)
    insults = [f"zork{prose(rng, 1)}" if i % 8 == 0 else "" for i in range(240)]
    rows = [
        (i, f"{prose(rng, 20)} {word} {prose(rng, 20)}")
        for i, word in enumerate(insults)
    ]
    labels = [(i, int(i % 8 == 0)) for i in range(160)] + [
        (None, 1),
        (200, None),
        (0, 0),
    ]
    docs_df = documents(spark, rows + edge_case_rows())
    model = train_toxicity_model(
        docs_df, spark.createDataFrame(labels + [(10_000, 0)], LABELS_SCHEMA)
    )
    scored = score_toxicity(docs_df, model).collect()
    assert len(scored) == docs_df.count() and all(0 <= row.score <= 1 for row in scored)
    assert sorted(row.doc_id for row in scored if row.score >= 0.5) == list(
        range(0, 240, 8)
    )


def test_learns_insult_outranked_by_many_more_significant_terms(spark):
    rng = random.Random(7)
    noise_text = " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(20_000)
    )
    texts = [f"{noise_text} {prose(rng, 2)}" for _ in range(9)]
    texts += [f"{prose(rng, 5)} zorkish {prose(rng, 5)}" for _ in range(8)]
    labels = [(i, int(i < len(texts))) for i in range(400)]
    texts += [prose(rng, 10) for _ in range(400 - len(texts))]
    docs_df = documents(spark, list(enumerate(texts)))
    examples_df = docs_df.selectExpr("text", "doc_id < 17 AS toxic")
    assert (
        toxicity._select_significant_terms(examples_df, 17 / 400)
        .filter("n = 9")
        .count()
        > 50_000
    )
    model = train_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert "zorkish" in model.lexicon


def test_learns_weights_from_texts_with_many_matches(spark, built_in):
    benign_text = "This will kill the process. " * 200
    rows = [(i, f"Step {i}. {benign_text}") for i in range(10)] + [
        (10, "You idiot"),
        (11, "Hello"),
    ]
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame(
        [(i, int(i == 10)) for i, _ in rows], LABELS_SCHEMA
    )
    model = train_toxicity_model(docs_df, labels_df)
    assert model.weights["threat"] < built_in.weights["threat"]
    assert [
        row.doc_id
        for row in score_toxicity(docs_df, model).collect()
        if row.score >= 0.5
    ] == [10]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_uninformative_labels_leave_default_model_unchanged(spark, built_in, rows):
    docs_df = documents(spark, rows)
    model = train_toxicity_model(
        docs_df, spark.createDataFrame([(1, 0), (2, 1)], LABELS_SCHEMA)
    )
    assert (model.lexicon, model.weights) == (built_in.lexicon, built_in.weights)
    assert score_toxicity(docs_df, model).filter("score < 0.5").count() == len(rows)


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    outcomes = [(row.predicted, row.toxic) for row in labelled_df.collect()]
    assert outcomes.count((1, 1)) >= 10 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )
