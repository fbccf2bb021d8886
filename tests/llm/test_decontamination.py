import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse.llm import decontamination, jobs
from forgepulse.llm.myers import min_substring_distance
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_rows,
    prose,
    write_corpus,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "Which planet of the solar system has the most moons?"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (pattern_char != text_char),
                )
            )
    return min(row)


@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert min_substring_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@settings(deadline=None, max_examples=60)
@given(
    st.integers(),
    st.sampled_from([0, Fraction(1, 70), Fraction(1, 10), Fraction(1, 3)]),
)
def test_piece_index_has_no_false_negatives(seed, max_edit_rate):
    rng = random.Random(seed)

    def random_text(max_length):
        return "".join(rng.choices("ab😀!", k=rng.randint(0, max_length)))

    def perturb(text):
        for _ in range(rng.randint(0, int(len(text) * max_edit_rate) + 3)):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + random_text(1) + text[pos + rng.randint(0, 1) :]
        return random_text(5) + text + random_text(5)

    patterns = ["a" + random_text(140) for _ in range(2)]
    texts = [perturb(rng.choice(patterns)) for _ in range(4)]
    expected = {
        (text_index, pattern_index): distance
        for text_index, text in enumerate(texts)
        for pattern_index, pattern in enumerate(patterns)
        if (distance := reference_edit_distance(pattern, text))
        <= len(pattern) * max_edit_rate
    }
    assert decontamination.PieceIndex(patterns, max_edit_rate).search(texts) == expected


@pytest.mark.parametrize("part_chars", [60, 1 << 20])
def test_detects_contamination_despite_case_whitespace_and_typos(
    spark, monkeypatch, part_chars
):
    monkeypatch.setattr(decontamination, "PART_CHARS", part_chars)
    items = [
        (1, QUESTION),
        (2, QUESTION),
        (3, None),
        (4, " "),
        (None, "Name a prime number."),
    ]
    items = documents(spark, items, ITEMS_SCHEMA)
    rows = [
        (1, "filler " * 50_000 + QUESTION.upper().replace(" ", "\n ")),
        (2, QUESTION.replace("most", "mots") + " Name a prime number."),
        (3, QUESTION[:30]),
        (4, QUESTION[30:]),
    ]
    docs = documents(spark, rows + edge_case_rows())
    actual = decontamination.find_benchmark_overlaps(docs, items).collect()
    assert len(actual) == docs.count()
    assert {
        row.doc_id: list(map(tuple, row.matches)) for row in actual if row.contaminated
    } == {
        1: [(1, 0), (2, 0)],
        2: [(None, 0), (1, 2), (2, 2)],
    }
    clean_df = decontamination.drop_contaminated(docs, items)
    assert (clean_df.columns, clean_df.count()) == (docs.columns, len(actual) - 2)


def test_partitioned_benchmark_needs_no_extra_corpus_scans(spark, monkeypatch):
    rng = random.Random(3)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [(item_id, prose(rng, 20)) for item_id in range(60)]
    rows = [
        (i, apply_random_edits(rng, items[i % 60][1], i % 5)) for i in range(200)
    ] + [(7, QUESTION)] * 9
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = documents(spark, [*items, (60, QUESTION)], ITEMS_SCHEMA)
    expected = sorted(decontamination.find_benchmark_overlaps(docs, items).collect())
    assert 50 < sum(row.contaminated for row in expected) < len(rows)

    monkeypatch.setattr(decontamination, "PART_CHARS", 300)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 3000)
    actual = decontamination.find_benchmark_overlaps(
        docs.mapInArrow(count_rows, docs.schema), items
    )
    assert rows_read.value == 2 * len(
        rows
    ), "one pass sizes the blocks, and one fills them"
    assert sorted(actual.collect()) == expected
    assert decontamination.find_benchmark_overlaps(docs.limit(0), items).collect() == []


def test_shared_prompt_does_not_trigger_verification(monkeypatch):
    rng = random.Random(1)
    prompt = "answer the following question briefly:"
    patterns = [f"{prompt} {prose(rng, 20, 'abcdefghijklmnop')}" for _ in range(300)]
    index = decontamination.PieceIndex(patterns, Fraction(1, 10))
    verify_calls = []
    original_verify = index._verify
    monkeypatch.setattr(
        index,
        "_verify",
        lambda *args: verify_calls.append(args) or original_verify(*args),
    )
    assert index.search([f"{prompt} nothing", patterns[7]]) == {(1, 7): 0}
    assert len(verify_calls) == 1


def test_job_matches_reference_edit_distances(spark, tmp_path):
    rng = random.Random(2)
    items = [(item_id, prose(rng, 10)) for item_id in range(4)] + [(4, "ab")]
    rows = [
        (i, f"{prose(rng, 3)} {apply_random_edits(rng, items[i % 4][1], i % 3)}")
        for i in range(40)
    ]
    tables = {
        "documents": documents(spark, rows),
        "benchmark": documents(spark, items, ITEMS_SCHEMA),
    }
    actual = (
        jobs.benchmark_leaks(spark, write_corpus(tmp_path, **tables))
        .orderBy("doc_id")
        .collect()
    )
    for (_, text), row in zip(rows, actual, strict=True):
        distances = [
            (item_id, reference_edit_distance(x, text), len(x) // 10)
            for item_id, x in items
        ]
        assert row.matches == [
            (item_id, edits)
            for item_id, edits, max_edits in distances
            if edits <= max_edits
        ]


def test_empty_tables(spark):
    docs = documents(spark, [(1, QUESTION)])
    items = documents(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    assert decontamination.find_benchmark_overlaps(docs.limit(0), items).collect() == []
    assert decontamination.find_benchmark_overlaps(docs, items.limit(0)).collect() == [
        (1, False, [])
    ]


def test_finds_all_verbatim_items_in_generated_corpus(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    items = jobs.read_table(spark, corpus_dir, "benchmark").collect()
    docs = jobs.read_table(spark, corpus_dir, "documents")
    rows = jobs.benchmark_leaks(spark, corpus_dir).join(docs, "doc_id").collect()
    for row in rows:
        assert {(x.item_id, 0) for x in items if x.text in row.text} <= set(
            map(tuple, row.matches)
        )
    assert 0 < sum(row.contaminated for row in rows) < len(rows) / 10
