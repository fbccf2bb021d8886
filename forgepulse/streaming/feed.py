"""Streaming pipelines with exactly-once writes to plain Parquet tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forgepulse.runtime import cached, fallback_settings, local_settings
from forgepulse.sources import files
from forgepulse.sources.exports import ExportStore

# Partition count for tables keyed by repository. Each micro-batch rewrites the affected partitions.
NUM_PARTITIONS = 8

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A streaming query copies the session config on startup, so pipelines must start one at a time.
_START_LOCK = Lock()


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. Spark's file sink tracks which files are committed."""

    rows: DataFrame
    partition_by: Sequence[str] = ()

    def writer(self, saved: ExportStore, name: str) -> DataStreamWriter:
        sink = self.rows.writeStream.format("parquet").option(
            "path", f"{saved.folder}/{name}"
        )
        return sink.partitionBy(*self.partition_by)

    def read(self, saved: ExportStore, name: str) -> DataFrame:
        return saved.spark.read.schema(self.rows.schema).parquet(
            f"{saved.folder}/{name}"
        )


@dataclass(frozen=True)
class UpsertTable:
    """A table upserted on `keys` and partitioned by the expression `part`.

    `rows` must emit the complete new value of each changed key from the stream's own state, so
    that replaying a micro-batch after a restart is idempotent. `finish` is a final stateless
    transformation applied to each micro-batch.
    """

    rows: DataFrame
    keys: Sequence[str]
    part: Column
    finish: Callable[[DataFrame], DataFrame] = lambda changed: changed

    def writer(self, saved: ExportStore, name: str) -> DataStreamWriter:
        def save(batch: DataFrame, _: int) -> None:
            # Coalescing to the same partition count moves no data. It only clears the batch's sort
            # order, which would otherwise make caching fail on Spark 4.1.
            with cached(batch.coalesce(max(1, batch.rdd.getNumPartitions()))) as batch:
                # State is only updated for evaluated partitions, so materialize the full batch once.
                batch.count()
                changes = self.finish(batch).withColumn("part", self.part)
                saved.upsert(name, changes, self.keys, "part")

        return self.rows.writeStream.outputMode("update").foreachBatch(save)

    def read(self, saved: ExportStore, name: str) -> DataFrame:
        if saved.has(name):
            return saved.read(name).drop("part")
        return self.finish(saved.spark.createDataFrame([], self.rows.schema))


def repo_partition_id(num_parts: int) -> Column:
    """Return the hash partition of `repo_id`, in the range [0, `num_parts`)."""
    if num_parts < 1:
        raise ValueError("num_parts must be positive")
    return pmod(F.hash("repo_id"), lit(num_parts))


class StreamingPipeline:
    """Streaming `tables` written to one directory. At most one may be an `UpsertTable`.

    Checkpoints are stored in the same directory, so a restarted pipeline resumes where it stopped.
    No pipeline sets a watermark: rows may arrive arbitrarily late and must not be dropped.

    `layout` describes any setting that determines how state or rows are keyed. Restarting with a
    different layout raises an error, because previously written rows would not be found.
    """

    def __init__(
        self, folder: str | None, layout: str = "", **tables: AppendTable | UpsertTable
    ) -> None:
        self._saved = ExportStore(next(iter(tables.values())).rows.sparkSession, folder)
        self._layout = layout
        self._tables = tables

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start one streaming query per table.

        `every` is a trigger interval such as "1 minute". If omitted, the queries process all
        available input and stop. State grows with the number of keys, so it is stored in RocksDB
        unless the session configures a provider. The number of shuffle partitions is fixed from
        the session config when the pipeline first starts.
        """
        spark = self._saved.spark
        checkpoints = f"{self._saved.folder}/_checkpoints"
        self._pin_layout(f"{checkpoints}/layout")
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}
        with _START_LOCK, fallback_settings(spark, settings | local_settings(spark)):
            return [
                table.writer(self._saved, name)
                .trigger(**trigger)
                .start(checkpointLocation=f"{checkpoints}/{name}")
                for name, table in self._tables.items()
            ]

    def drain(self) -> Self:
        """Process all available input. If one query fails, the others are stopped."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last committed micro-batch."""
        return self._tables[name].read(self._saved, name)

    def _pin_layout(self, path: str) -> None:
        if not files.exists(self._saved.spark, path):
            files.write_text(self._saved.spark, path, self._layout)
        if (pinned := files.read_text(self._saved.spark, path)) != self._layout:
            raise ValueError(
                f"the feed in {self._saved.folder} is laid out for {pinned!r}, "
                f"not {self._layout!r}; use a new folder"
            )
