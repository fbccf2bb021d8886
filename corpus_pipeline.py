"""Build a training data mix from raw documents.

Each stage is a function of (spark, docs, data_dir). Its output is checkpointed as Parquet in the
shared scratch directory and read back as the next stage's `docs`, so losing an executor does not
recompute any stage. Every stage except the last preserves its input columns, regardless of their
names. All stages process texts of any length without truncation and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from forgepulse.llm import (
    decontamination,
    jaccard_join,
    language_id,
    mixing,
    secret_scan,
)
from forgepulse.llm.jobs import SOURCE_WEIGHTS
from forgepulse.llm.tables import read_table
from forgepulse.runtime import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are not predominantly in one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. Rows with a null `lang` are
    classified like any other, and duplicate rows are either all kept or all dropped. If no row has
    a `lang`, there are no labels to train on and all rows are kept.
    """
    return language_id.keep_identified(docs, language_id.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate identical rows.

    A text with no words forms its own cluster.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept, and duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`.

    No rows are dropped, nulls are preserved, and duplicate rows are redacted identically.
    """
    redacted_df = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, adding a `copy_number`.

    A null source is treated as a separate source, and texts with no words are dropped. Duplicate
    rows are sampled individually, and any existing `copy_number` column is overwritten.
    """
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
