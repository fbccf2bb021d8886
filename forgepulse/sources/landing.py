"""Batch and streaming reads of the collector's landing zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forgepulse.runtime import repartition_small_scan
from forgepulse.sources import files
from forgepulse.sources.exports import ExportStore
from forgepulse.sources.schemas import TABLE_SCHEMAS, to_ddl

FORMAT_BY_SUFFIX = {"parquet": "parquet", "jsonl": "json", "json": "json"}

# Lossless coercions from stored to declared types. Timestamps without a zone are treated as UTC.
TYPE_COERCIONS = {"timestamp_ntz": "timestamp", "int": "bigint"}

# Approximate input size per core of each micro-batch when a stream processes a backlog.
STREAM_BYTES_PER_CORE = 256 * 1024**2


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


@dataclass(frozen=True)
class LandingZone:
    """Input tables named `<table>.parquet` or `<table>.jsonl`, each a file or a directory.

    A `<table>` directory exported by a job in this library can also be read, so jobs can be
    chained.
    """

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Missing columns are read as null."""
        if (exported_df := self._saved(table)) is not None:
            return exported_df.to(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table])))
        suffix = self._suffix(table)
        file_format = FORMAT_BY_SUFFIX[suffix]
        reader = self.spark.read.schema(to_ddl(TABLE_SCHEMAS[table]))
        path = f"{self.folder}/{table}.{suffix}"
        return reader.load(path, file_format, **files.READ_OPTIONS[file_format])

    def read_for_parsing(self, table: str) -> DataFrame:
        """Read a table whose JSON will be parsed before any shuffle, repartitioning it if small."""
        return repartition_small_scan(self.read(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        suffix = self._suffix(table)
        file_format = FORMAT_BY_SUFFIX[suffix]
        batch_bytes = STREAM_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        path_glob = f"{self.folder}/{{{table}.{suffix}}}"
        # By default, files more than a week older than the newest one are silently skipped.
        reader = reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
        return reader.load(path_glob, file_format, **files.READ_OPTIONS[file_format])

    def check_schema(self, table: str) -> None:
        """Raise `SchemaMismatchError` unless a Parquet table has every declared column and type.

        Without this check, a missing column is read as null. JSON Lines files have no schema, so
        a value of the wrong type fails at read time instead.
        """
        if self._saved(table) is not None or self._suffix(table) != "parquet":
            return
        actual_types = dict(
            self.spark.read.parquet(f"{self.folder}/{table}.parquet").dtypes
        )
        mismatches = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in TABLE_SCHEMAS[table].items()
            if expected_type
            not in (
                actual_types.get(column),
                TYPE_COERCIONS.get(actual_types.get(column)),
            )
        ]
        if mismatches:
            raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")

    def _saved(self, table: str) -> DataFrame | None:
        store = ExportStore(self.spark, self.folder)
        return store.read(table) if store.has(table) else None

    def _suffix(self, table: str) -> str:
        for suffix in FORMAT_BY_SUFFIX:
            if files.exists(self.spark, f"{self.folder}/{table}.{suffix}"):
                return suffix
        raise FileNotFoundError(
            f"{self.folder} holds no Parquet or JSON-lines table {table}"
        )
