import random
from collections import Counter

import duckdb

from forgepulse.llm import jobs
from forgepulse.llm.quality import QUALITY_VERDICTS_SQL, Rule, apply_quality_rules
from tests.llm.corpora import (
    documents,
    sorted_tuples,
    edge_case_rows,
    prose,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def test_counts_match_reference(spark):
    rng = random.Random(10)
    fragments = ["a ", "a ", "b ", "A\n", "\n", "#\r\n", "😀\x0b", " "]
    rows = [
        (i, "".join(rng.choices(fragments, k=i % 40))) for i in range(200)
    ] + edge_case_rows()
    actual = apply_quality_rules(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert reference_counts(row.text or "").items() <= row.counts.asDict().items()


def test_low_quality_documents_fail_expected_rules(spark):
    rng = random.Random(11)
    lines = [f"The {prose(rng, 4)} of {prose(rng, 4)}" for _ in range(6)]
    clean_text = "\n".join(lines)
    cases = {
        clean_text: [],
        lines[0]: ["n_words"],
        clean_text.upper(): ["capital_ratio"],
        clean_text.replace(" of ", " | of # "): ["symbol_ratio"],
        prose(rng, 60, "xyz"): ["stop_word_ratio"],
        "\n".join(lines * 2): ["repeat_word_ratio", "dup_line_ratio"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_ratio"],
        "...\n".join(lines): ["ellipsis_line_ratio"],
        clean_text + "x" * 900: ["mean_word_length"],
    }
    for row in apply_quality_rules(documents(spark, list(enumerate(cases)))).collect():
        assert (row.failed_rules, row.kept) == (cases[row.text], not cases[row.text])


def test_rule_bounds_are_inclusive(spark):
    docs_df = documents(spark, [(count, "a " * count) for count in range(5)])
    kept_df = apply_quality_rules(docs_df, [Rule("n_words", 2, 3)]).filter("kept")
    assert [row.doc_id for row in kept_df.collect()] == [2, 3]
    assert apply_quality_rules(docs_df, []).filter("kept").count() == 5
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_job_matches_reference_sql_without_python_udfs_or_shuffle(spark, data_root):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as conn:
        conn.read_parquet(str(data_dir / "documents.parquet")).create_view("documents")
        expected = conn.sql(QUALITY_VERDICTS_SQL).fetchall()
    verdicts_df = jobs.quality_verdicts(spark, str(data_dir))
    assert sorted_tuples(verdicts_df.collect()) == sorted_tuples(expected)
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
