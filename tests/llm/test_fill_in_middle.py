import random
import re
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from forgepulse.llm import jobs
from forgepulse.llm.boundary_set import (
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from forgepulse.llm.fill_in_middle import (
    INFILLING_EXAMPLES_SQL,
    OUTPUT_COLUMNS,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from tests.llm.corpora import documents, sorted_tuples, edge_case_rows, write_corpus
from tests.support import assert_same_rows

PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "word": r"\S*\s+|\S+", "character": "(?s)."}


def make_synthetic_rows():
    rng = random.Random(1)
    fragments = ["\n", "\n", " ", "\r", "a", "é", "😀", "\u2028", "<", "<S", "P>", "M"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    texts += ["\n" * 200_000, "ab\n" * 50_000, "has <M> inside\nand more", "\n"]
    return [*enumerate(texts, -5), *edge_case_rows()]


def reference_example(doc_id, text, unit, seed, rate_percent):
    text = text or ""
    units = re.findall(PATTERNS[unit], text, re.ASCII)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= rate_percent:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if draws[3] % 100 < 50 else "psm"
    segments = {"p": f"<P>{prefix}", "s": f"<S>{suffix}", "m": f"<M>{middle}"}
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(map(segments.get, form)),
    )


def test_rank_and_select_match_sorted_array_for_all_container_types():
    rng, size = np.random.default_rng(0), 1 << 16
    sparse, dense = (
        np.sort(rng.choice(size, count, replace=False)) for count in (4096, 20_000)
    )
    runs = np.concatenate(
        [np.arange(start, start + 90) for start in range(7, size - 90, 100)]
    )
    members = np.concatenate(
        [sparse, size + dense, 5 * size + runs, 2**40 + np.arange(size)]
    )
    boundaries = BoundarySet.of(members)
    expected_types = [ArrayContainer, BitmapContainer, RunContainer, RunContainer]
    assert [type(container) for container in boundaries.containers] == expected_types

    ranks = rng.permutation(len(members))
    assert np.array_equal(boundaries.select(ranks), members[ranks])
    probes = np.concatenate([np.arange(7 * size), 2**40 + np.arange(-3, size + 3)])
    assert np.array_equal(boundaries.rank(probes), np.searchsorted(members, probes))
    assert BoundarySet.of(members[:0]).rank(probes[:2]).tolist() == [0, 0]


@pytest.mark.parametrize(
    ("unit", "rate"), [("line", 100), ("word", 60), ("character", 100)]
)
def test_examples_match_reference_and_round_trip(spark, unit, rate):
    rows = make_synthetic_rows()
    docs = documents(spark, rows).withColumns({"form": lit(1), "cuts": lit(2)})
    result_df = fill_in_middle(docs, unit, seed=3, rate_percent=rate)
    assert result_df.columns == [*docs.drop("form").columns, *OUTPUT_COLUMNS]
    restored = restore_text(col("output"), col("form"))
    expected = [(*reference_example(*row, unit, 3, rate), row[1] or "") for row in rows]
    actual = result_df.select("doc_id", *OUTPUT_COLUMNS, restored).collect()
    assert sorted_tuples(actual) == sorted_tuples(expected)
    assert fill_in_middle(docs.limit(0), unit).collect() == []


@pytest.mark.parametrize("marks", ["a,a,b", ",a,b", "ab,bc,x", "##,a,b"])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinel"):
        Sentinels(*marks.split(","))


def test_job_matches_reference_sql(spark, data_root, tmp_path):
    edge_case_dir = write_corpus(
        tmp_path, documents=documents(spark, make_synthetic_rows())
    )
    for corpus_dir in (edge_case_dir, str(data_root / "sf0.01")):
        with duckdb.connect() as conn:
            table = pq.read_table(
                f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"]
            )
            conn.register("documents", table)
            expected = conn.sql(INFILLING_EXAMPLES_SQL).to_arrow_table()
        actual = jobs.infilling_examples(spark, corpus_dir).toArrow()
        assert actual.schema.types == expected.schema.types
        assert_same_rows(actual, expected)
