"""File format options, and file system operations that the DataFrame API does not provide.

The operations use the Hadoop FileSystem API, so they work on any storage Spark can write to.
"""

import re
from contextlib import closing
from functools import lru_cache
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# RFC 4180 quoting. A fixed line separator preserves carriage returns inside values.
_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}

WRITE_OPTIONS = {
    "parquet": {},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV files are not splittable, so cap their size.
        "maxRecordsPerFile": "1000000",
    },
}

READ_OPTIONS = {
    "parquet": {},
    # A malformed line means a corrupt file. A malformed body in a valid line is just a string.
    "json": {"mode": "FAILFAST"},
    # Null is written as an empty field and the empty string as "". Spark reads both as null unless
    # nullValue is a sentinel that never occurs in the data.
    "csv": {
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    },
}

_SCHEME_AND_AUTHORITY = re.compile(r"(?:[^/:]+:)?(?://[^/]*)?")


@lru_cache(maxsize=16)
def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


@lru_cache(maxsize=16)
def _get_file_system(spark: SparkSession, root: str) -> JavaObject:
    """Return the Hadoop FileSystem for `root`.

    Cached because each lookup copies the configuration, which is slower than most operations.
    """
    return _to_hadoop_path(spark, root).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


def _to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return _java_class(spark, "org.apache.hadoop.fs.Path")(path)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    return _get_file_system(
        spark, f"{_SCHEME_AND_AUTHORITY.match(path)[0]}/"
    ), _to_hadoop_path(spark, path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J round trips per entry.
    statuses = file_system.listStatus(hadoop_path)
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.splitlines())


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    temp_path = f"{path}.{uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory, failing if `new_path` already exists."""
    file_system, source = _resolve_path(spark, path)
    target = _to_hadoop_path(spark, new_path)
    if file_system.exists(target):
        raise FileExistsError(new_path)
    if not (
        file_system.mkdirs(target.getParent()) and file_system.rename(source, target)
    ):
        raise OSError(f"could not rename {path} to {new_path}")
