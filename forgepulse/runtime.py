"""Session configuration, shared scratch space, and materialization and caching helpers."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, struct

from forgepulse.functions.columns import named_columns

Result = TypeVar("Result")

# Performance tuning only: job results do not depend on these settings.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON compresses so well that the default 1 MB of shuffle data takes seconds to parse.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A body can be tens of kilobytes, so the default 4,096 rows per batch use too much memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1024",
    # Each bucket of responses is a single sorted file, so joins can skip re-sorting the bodies.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Recording the Python call site of each expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without this, shuffle files stay on disk until garbage collection triggers their cleanup.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def session_builder(app_name: str = "forgepulse") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def local_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode, or none on a cluster.

    On a single machine, the default of 200 is mostly overhead wherever Spark cannot coalesce
    small partitions: in cached tables and in streaming state.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.shuffle.partitions": str(num_cores)} if is_local(spark) else {}


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the folder that `spark.checkpoint.dir` names.

    Every executor must see that folder, so only a local session may go without the setting.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgepulse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/forgepulse-{sc.applicationId}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to shared scratch space and read them back, truncating the lineage.

    The copy survives executor loss. Unlike a checkpoint, it supports column pruning and gives
    the optimizer an accurate size where estimation errors would compound across iterations.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "stage")
    with fallback_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def measure(rows: DataFrame, /, **aggregates: Column | str) -> Row:
    """Eagerly compute global aggregates and return them as a single row."""
    return rows.agg(*named_columns(**aggregates)).first()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def evaluate_once(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it and pushes those
    filters down toward the scan. It does neither for the output of a generator.
    """
    return rows.select("*", inline(array(struct(*named_columns(**columns)))))


def leaves_cores_idle(scan_df: DataFrame) -> bool:
    """Return whether a file scan has at most half as many splits as there are cores."""
    return (
        2 * scan_df.rdd.getNumPartitions()
        <= scan_df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan that has too few splits for the cores; leave larger scans unchanged.

    JSON compresses so well that even a small split can be expensive to parse.
    """
    if not leaves_cores_idle(scan_df):
        return scan_df
    # Use hash partitioning, because round-robin would make Spark sort the rows first.
    return scan_df.repartition(
        scan_df.sparkSession.sparkContext.defaultParallelism, *scan_df.columns
    )


def run_in_parallel(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Concurrently run functions that submit independent Spark jobs; return results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
