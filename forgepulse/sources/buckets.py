"""Parquet directories bucketed by a key, so that joins on that key avoid shuffling them.

Spark reads bucketing metadata only from its catalog, so a directory is registered as an external
table just long enough to plan a write or scan. A scan stores the bucket count in the metadata of
its key column.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, nvl2, struct
from pyspark.sql.types import StructType

from forgepulse.runtime import scratch_path

# Each bucket is sorted in one task. This many responses are about 120 MB, which avoids spilling.
ROWS_PER_BUCKET = 25_000

_NUM_BUCKETS_KEY = "num_buckets"


def write(rows: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write one sorted file per bucket. `rows` must already be partitioned into those buckets."""
    with _temp_table_name(rows.sparkSession) as table_name:
        rows.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", path=path
        )


def read(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a bucketed directory created by `write`."""
    columns_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet OPTIONS (path '{escaped_path}') "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
        )
        return spark.table(table_name).withMetadata(
            key, {_NUM_BUCKETS_KEY: num_buckets}
        )


def count(rows: DataFrame, key: str) -> int:
    """Return the bucket count of a DataFrame from `read`, or 0 for any other DataFrame."""
    return rows.schema[key].metadata.get(_NUM_BUCKETS_KEY, 0)


def clear_bucketing(rows: DataFrame, key: str) -> DataFrame:
    """Reset the bucket count of rows that may derive from `read` but are no longer bucketed."""
    return rows.withMetadata(key, {_NUM_BUCKETS_KEY: 0})


def estimate_num_buckets(scan_df: DataFrame) -> int:
    """Estimate a file scan's bucket count from `ROWS_PER_BUCKET`, at least one per split and core.

    The split count alone is unreliable: JSON compresses so well that one split can hold gigabytes.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    buckets_per_core = max(1, ceil(scan_df.count() / ROWS_PER_BUCKET / num_cores))
    return max(scan_df.rdd.getNumPartitions(), buckets_per_core * num_cores)


def repartition_like(rows: DataFrame, bucketed_df: DataFrame, key: str) -> DataFrame:
    """Co-partition `rows` with `bucketed_df`. Otherwise Spark may shuffle either side of a join."""
    return rows.repartition(count(bucketed_df, key), key).hint("merge")


def upsert(bucketed_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert the materialized `updates_df` by `key` into a DataFrame from `read`.

    The result stays bucketed, and only the keys of `bucketed_df` are shuffled. They are written
    to a patch table with the same bucketing, which holds the new row for each upserted key.
    """
    spark = bucketed_df.sparkSession
    num_buckets = count(bucketed_df, key)
    value_columns = bucketed_df.drop(key).columns
    new_row = col("_new")
    changed_df = updates_df.select(key, struct(*value_columns).alias("_new"))
    unchanged_keys_df = bucketed_df.select(key).join(
        repartition_like(updates_df.select(key), bucketed_df, key), key, "anti"
    )
    patch_df = changed_df.unionByName(unchanged_keys_df, allowMissingColumns=True)
    path = scratch_path(spark, "patch")
    write(patch_df.repartition(num_buckets, key), path, key, num_buckets)
    joined_df = (
        read(spark, path, patch_df.schema, key, num_buckets)
        .hint("merge")
        .join(bucketed_df, key, "left")
    )
    return joined_df.select(
        key, *[nvl2(new_row, new_row[name], name).alias(name) for name in value_columns]
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"forgepulse_{uuid4().hex}"
    try:
        yield table_name
    finally:
        # The table is external, so dropping it does not delete its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
