import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from forgepulse.runtime import materialize
from tests.llm.corpora import documents, apply_random_edits, edge_case_rows, prose

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_ITEM = prose(random.Random(13), 20)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_output_of_previous_stage(spark, folder):
    rng = random.Random(14)
    texts = [prose(rng, 100) for _ in range(30)]
    texts[1] = "12345 ..."
    texts[2], texts[3] = texts[0], apply_random_edits(rng, texts[0], 1)
    texts[4] += f" {BENCHMARK_ITEM}"
    # Dummy password, not a real credential.
    texts[5] += " password=k3Jq9zLm"
    rows = [(i, text, "aa", f"source{i % 2}") for i, text in enumerate(texts)]
    rows += [(doc_id, text, None, None) for doc_id, text in edge_case_rows()]
    docs_df = documents(spark, rows, DOCS_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )

    kept_ids = {row[0] for row in rows}
    dropped_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        output_ids = {row.doc_id for row in result_df.collect()}
        dropped_per_stage.append(kept_ids - output_ids)
        kept_ids = output_ids
    assert dropped_per_stage == [
        {1, 10_000, 10_001, 10_002, 10_003},
        {2, 3, None},
        {4},
        set(),
    ]
    masked = docs_df.filter("doc_id = 5").first()
    assert masked.text.endswith(" password=<SECRET>") and masked.n_chars == len(
        masked.text
    )

    mixed = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect()
    assert {row.doc_id for row in mixed} <= kept_ids
    assert sorted(row.copy_number for row in mixed if row.doc_id == 0) == [1, 2, 3]


def test_empty_corpus_returns_no_rows(spark, folder):
    spark.createDataFrame([], DOCS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_keeps_valid_edge_case_rows_with_null_lang_and_source(spark, folder):
    rows = [(doc_id, text, None, None) for doc_id, text in edge_case_rows()]
    documents(spark, rows, DOCS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in mixed} == set(range(10_004, 10_010))
