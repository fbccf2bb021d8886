"""Plain file-based tables, published atomically at fixed paths that any reader can open.

`<folder>/<table>` contains only current files. New tables or partitions are staged, committed
together by a single rename to `_switch`, and then moved into place one by one. If a run fails after
the commit, `ExportStore` still reads the new state, and the next write completes the move. Replaced
data is archived under `_superseded` and never deleted. Concurrent writers are not supported.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from forgepulse.functions.columns import quoted
from forgepulse.runtime import run_in_parallel, measure, scratch_path
from forgepulse.sources import buckets, files

# Records how a table was written. Parquet and CSV readers skip names with a leading underscore.
MANIFEST = "_manifest.json"


class ExportStore:
    """Exported tables in one directory, which defaults to the session's scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        self.spark = spark
        self.folder = folder or scratch_path(spark, "output")
        self._switch = f"{self.folder}/_switch"
        self._waiting = f"{self._switch}/_new"

    def has(self, name: str) -> bool:
        """Return whether a table with this name has been exported."""
        return files.exists(self.spark, f"{self._path(name)}/{MANIFEST}")

    def manifest(self, name: str) -> dict:
        """Return the parsed manifest of a table."""
        return json.loads(files.read_text(self.spark, f"{self._path(name)}/{MANIFEST}"))

    def partitions(self, name: str) -> dict[str, str]:
        """Map each `column=value` partition of a table to its parent directory."""
        base_paths = self._path(name), f"{self._waiting}/{name}"
        return {
            entry: base_path
            for base_path in base_paths
            for entry in files.list_names(self.spark, base_path)
            if "=" in entry
        }

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table, whichever session wrote it."""
        path = self._path(name)
        manifest = self.manifest(name)
        file_format = manifest["format"]
        schema = StructType.fromJson(manifest["schema"])
        if "buckets" in manifest:
            return buckets.read(self.spark, path, schema, *manifest["buckets"])
        paths_by_base = {path: [path]}
        if files.exists(self.spark, self._switch) and (
            partitions := self.partitions(name)
        ):
            paths_by_base = {}
            for partition, base_path in partitions.items():
                paths_by_base.setdefault(base_path, []).append(
                    f"{base_path}/{partition}"
                )
        options = files.READ_OPTIONS[file_format]
        scans = [
            self.spark.read.load(
                paths, file_format, schema, basePath=base_path, **options
            )
            for base_path, paths in paths_by_base.items()
        ]
        return reduce(DataFrame.union, scans).select(*map(quoted, schema.names))

    def replace(self, file_format: str = "parquet", /, **tables: DataFrame) -> None:
        """Overwrite the named tables in a single atomic commit."""
        with self.staging(*tables) as staging_dir:
            write_tasks = [
                partial(_write, tables[name], f"{staging_dir}/{name}", file_format)
                for name in tables
            ]
            run_in_parallel(self.spark, write_tasks)

    def replace_bucketed(
        self, name: str, rows: DataFrame, key: str, num_buckets: int
    ) -> None:
        """Overwrite a bucketed table. `rows` must already be partitioned into its buckets."""
        with self.staging(name) as staging_dir:
            buckets.write(rows, f"{staging_dir}/{name}", key, num_buckets)
            _write_manifest(
                rows, f"{staging_dir}/{name}", "parquet", buckets=[key, num_buckets]
            )

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_column: str,
        partition_values: Sequence[object],
    ) -> None:
        """Overwrite the given partitions of a Parquet table, leaving the others unchanged."""
        with self.staging(name) as staging_dir:
            rows.write.partitionBy(partition_column).parquet(f"{staging_dir}/{name}")
            if not self.has(name):
                _write_manifest(rows, f"{staging_dir}/{name}", "parquet")
            written_entries = files.list_names(self.spark, f"{staging_dir}/{name}")
            for empty_partition in {
                f"{partition_column}={value}" for value in partition_values
            }.difference(written_entries):
                files.make_dirs(self.spark, f"{staging_dir}/{name}/{empty_partition}")

    def upsert(
        self,
        name: str,
        updates_df: DataFrame,
        keys: Sequence[str],
        partition_column: str,
    ) -> None:
        """Upsert the materialized `updates_df` by `keys`, rewriting only the affected partitions.

        The keys must determine `partition_column`. The operation is idempotent.
        """
        affected_partitions = measure(
            updates_df, found=collect_set(partition_column)
        ).found
        if self.has(name):
            existing_df = self.read(name).filter(
                col(partition_column).isin(affected_partitions)
            )
            updates_df = updates_df.unionByName(
                existing_df.join(updates_df, list(keys), "anti")
            )
        self.replace_partitions(
            name,
            updates_df.hint("rebalance", partition_column),
            partition_column,
            affected_partitions,
        )

    @contextmanager
    def staging(self, *names: str) -> Iterator[str]:
        """Yield a staging directory for the named tables, and commit them when the block exits.

        A table staged with a `MANIFEST` replaces the whole existing table. Without one, each
        staged partition replaces the existing partition of the same name.
        """
        for name in names:
            if files.exists(self.spark, f"{self.folder}/{name}") and not self.has(name):
                raise FileExistsError(
                    f"{self.folder}/{name} exists and is not an export"
                )
        incoming_dir = f"{self.folder}/_incoming/{_new_version()}"
        yield f"{incoming_dir}/_new"
        # Finish any interrupted commit only now, because the block may have been reading its files.
        self.complete_switch()
        files.rename(self.spark, incoming_dir, self._switch)
        self.complete_switch()

    def complete_switch(self) -> None:
        """Move any committed but still pending tables and partitions to their final paths."""
        if not files.exists(self.spark, self._switch):
            return
        for name in files.list_names(self.spark, self._waiting):
            entries = files.list_names(self.spark, f"{self._waiting}/{name}")
            partitions = [f"{name}/{entry}" for entry in entries if "=" in entry]
            for path in [name] if MANIFEST in entries else partitions:
                if files.exists(self.spark, f"{self.folder}/{path}"):
                    files.rename(
                        self.spark, f"{self.folder}/{path}", f"{self._switch}/{path}"
                    )
                files.rename(
                    self.spark, f"{self._waiting}/{path}", f"{self.folder}/{path}"
                )
        files.rename(
            self.spark, self._switch, f"{self.folder}/_superseded/{_new_version()}"
        )

    def _path(self, name: str) -> str:
        is_pending = files.exists(self.spark, f"{self._waiting}/{name}/{MANIFEST}")
        return f"{self._waiting if is_pending else self.folder}/{name}"


def publish(
    folder: str | None, file_format: str = "parquet", /, **tables: DataFrame
) -> ExportStore:
    """Export the named tables to `folder`, overwriting earlier exports of the same names."""
    store = ExportStore(next(iter(tables.values())).sparkSession, folder)
    store.replace(file_format, **tables)
    return store


def _write(rows: DataFrame, path: str, file_format: str) -> None:
    rows.write.save(path, file_format, **files.WRITE_OPTIONS[file_format])
    _write_manifest(rows, path, file_format)


def _write_manifest(
    rows: DataFrame, path: str, file_format: str, **extra_fields: object
) -> None:
    manifest = {
        "format": file_format,
        "schema": rows.schema.jsonValue(),
        **extra_fields,
    }
    files.write_text(rows.sparkSession, f"{path}/{MANIFEST}", json.dumps(manifest))


def _new_version() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
