"""Data quality checks on the archive's endpoint tables, run before features are built."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json

from forgepulse.features.table import Archive
from forgepulse.functions.columns import named_columns
from forgepulse.operators.lookup import bloom_might_contain, salted_lookup
from forgepulse.runtime import run_in_parallel, materialize
from forgepulse.sources.files import WRITE_OPTIONS

# The columns of each table that must be non-null to compute features.
REQUIRED_COLUMNS = {
    "repo_contributors": ("contributions",),
    "repo_languages": ("bytes",),
    "repo_tags": ("name",),
    "repo_events": ("type", "created_at"),
    "repo_deployments": ("ref", "created_at"),
}

# Wide tables in which rows sharing an ID are identical, so only a few columns need validating.
ROW_ID_COLUMNS = {"repo_events": "event_id"}

QUARANTINE_REASONS = {
    "num_repeated": "repeated",
    "num_orphans": "orphan",
    "num_incomplete": "incomplete",
}


def find_invalid_rows(repos: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows to quarantine: `table_name`, `reason`, the `record` as JSON, and `num_rows`.

    Duplicates after the first occurrence are `repeated`. The first occurrence is an `orphan` if its
    repository is unknown, or else `incomplete` if a required column is null.
    """
    repo_ids = reduce(DataFrame.union, [df.select("repo_id") for df in tables.values()])
    unknown_repo_ids = materialize(
        repo_ids.distinct().join(repos, "repo_id", "left_anti")
    )
    checks = [
        partial(_find_invalid_table_rows, unknown_repo_ids, name, df)
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, run_in_parallel(repos.sparkSession, checks))


def _find_invalid_table_rows(
    unknown: DataFrame, name: str, rows: DataFrame
) -> DataFrame:
    required_cols = REQUIRED_COLUMNS[name]
    dedup_keys = (
        [ROW_ID_COLUMNS[name], "repo_id", *required_cols]
        if name in ROW_ID_COLUMNS
        else rows.columns
    )
    is_incomplete = " OR ".join(f"{column} IS NULL" for column in required_cols)
    is_candidate = expr(f"copies > 1 OR {is_incomplete}") | bloom_might_contain(
        col("repo_id"), unknown
    )
    candidates = materialize(
        rows.groupBy(*dedup_keys)
        .agg(*named_columns(copies="count(*)"))
        .filter(is_candidate)
    )
    reasons_expr = f"""
        stack(2, 'repeated', copies - 1,
                 CASE WHEN orphan THEN 'orphan' WHEN {is_incomplete} THEN 'incomplete' END, 1L)
        AS (reason, num_rows)
    """
    invalid_rows = (
        salted_lookup(candidates, unknown.withColumn("orphan", lit(True)), ["repo_id"])
        .selectExpr("*", reasons_expr)
        .filter("reason IS NOT NULL AND num_rows > 0")
    )
    if id_col := ROW_ID_COLUMNS.get(name):
        full_rows = rows.filter(
            bloom_might_contain(col(id_col), candidates)
        ).dropDuplicates([id_col])
        invalid_rows = full_rows.join(
            invalid_rows.select(id_col, "reason", "num_rows"), id_col
        )
    record = to_json(struct(*rows.columns), WRITE_OPTIONS["json"]).alias("record")
    return invalid_rows.select(
        lit(name).alias("table_name"), "reason", record, "num_rows"
    )


def filter_complete_rows(rows: DataFrame, name: str) -> DataFrame:
    """Drop rows with a null in any of the table's required columns."""
    return rows.dropna(subset=REQUIRED_COLUMNS[name])


def clean_archive(archive: Archive) -> Archive:
    """Drop incomplete rows and deduplicate. Orphans are kept, as they join to no known repository."""

    def clean_table(name: str) -> DataFrame:
        df = filter_complete_rows(archive.tables()[name], name)
        return (
            df.dropDuplicates([ROW_ID_COLUMNS[name]])
            if name in ROW_ID_COLUMNS
            else df.distinct()
        )

    cleaned_tables = {
        name.removeprefix("repo_"): clean_table(name) for name in REQUIRED_COLUMNS
    }
    return replace(archive, **cleaned_tables)


def build_validation_report(
    tables: Mapping[str, DataFrame], quarantine: DataFrame
) -> DataFrame:
    """Count each table's valid rows, and its quarantined rows by reason."""
    row_counts = [
        df.agg(*named_columns(table_name=lit(name), num_rows="count(*)"))
        for name, df in tables.items()
    ]
    reason_aggs = {
        name: f"sum(if(reason = '{reason}', num_rows, 0))"
        for name, reason in QUARANTINE_REASONS.items()
    }
    return (
        reduce(DataFrame.unionByName, row_counts)
        .join(
            quarantine.groupBy("table_name").agg(*named_columns(**reason_aggs)),
            "table_name",
            "left",
        )
        .fillna(0)
        .withColumn("num_valid", expr(" - ".join(["num_rows", *QUARANTINE_REASONS])))
    )
