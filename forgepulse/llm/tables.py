"""Read the tables in a corpus directory, each stored as `<table>.parquet`.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
