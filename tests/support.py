"""Test helpers for writing small input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from fnmatch import fnmatch
from functools import partial
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from forgepulse.plans import sql
from forgepulse.sources import files
from forgepulse.sources.schemas import ROOT_OBJECT_FIELDS, TABLE_SCHEMAS

Rows = DataFrame | pa.Table | Iterable[dict]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema of `table`; omitted columns are null."""

    def get_arrow_type(column: str) -> pa.DataType:
        if column in ROOT_OBJECT_FIELDS:
            return pa.struct([(key, pa.string()) for key in ROOT_OBJECT_FIELDS[column]])
        return ARROW_TYPES[TABLE_SCHEMAS[table][column]]

    schema = pa.schema(
        [(column, get_arrow_type(column)) for column in TABLE_SCHEMAS[table]]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: str, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows))


def write_landing_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Append a Parquet part file to each of the named tables in `data_dir`."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(arrow_table(name, rows), table_dir / "_incoming")
        (table_dir / "_incoming").rename(table_dir / f"part-{part_index}.parquet")
    return str(data_dir)


def load(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the expected result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.from_arrow(pq.read_table(f"{data_dir}/{table}.parquet")).create(
                table
            )
        return connection.sql(sql.get_job_sql(name)).to_arrow_table()


@contextmanager
def stopped_at_rename(
    target: str, number: int = 1, takes_effect: bool = False
) -> Iterator[None]:
    """Inject a failure at the nth rename to a path matching `target`; expect the block to raise."""
    original_rename = files.rename
    match_counter = count(1)

    def rename_or_fail(spark: SparkSession, path: str, new_path: str) -> None:
        should_fail = fnmatch(new_path, target) and next(match_counter) == number
        if takes_effect or not should_fail:
            original_rename(spark, path, new_path)
        if should_fail:
            raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(files, "rename", rename_or_fail)
        yield


stopped_before_commit = partial(stopped_at_rename, "*/_switch", takes_effect=False)
stopped_after_commit = partial(stopped_at_rename, "*/_switch", takes_effect=True)


def collect_rows(result: Rows) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def get_single_row(df: DataFrame) -> dict:
    (row,) = collect_rows(df)
    return row


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: actual_row[name]
            for name in expected_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"found {mismatches} in place of {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows: Rows) -> list[dict]:
    def sort_key(row: dict) -> list[str]:
        return [
            str(value)
            for _, value in sorted(row.items())
            if not isinstance(value, float)
        ]

    return sorted(collect_rows(rows), key=sort_key)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b and type(a) is type(b)
