"""Persist walks by full export, resumable batch collection or incremental refresh.

    <folder>/walk/part=7/rows/*.csv    same layout for errors/ and pruned/
    <folder>/walk/part=7/visits/       Parquet: URLs attempted by the partition's repositories

Repositories are hash-partitioned by id. All data for a repository is stored in its partition
directory, which is replaced by a rename, so an interrupted run never leaves a repository partially
written. The partition directories are also the only record of progress.
"""

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, pmod

from forgepulse.crawl import walk
from forgepulse.crawl.claims import START_DEPTH
from forgepulse.crawl.fields import ALLOWED_KEYS
from forgepulse.crawl.merge import merge_refetches
from forgepulse.crawl.responses import bucket_by_url
from forgepulse.crawl.retention import PRUNED_PATHS, prune_paths
from forgepulse.crawl.walk import LinkWalk
from forgepulse.functions.columns import named_columns
from forgepulse.functions.links import root_url
from forgepulse.operators.lookup import salted_lookup
from forgepulse.runtime import run_in_parallel, leaves_cores_idle, materialize, measure
from forgepulse.settings import API_PREFIX
from forgepulse.sources import buckets, files
from forgepulse.sources.exports import MANIFEST, ExportStore, publish
from forgepulse.sources.schemas import to_ddl

log = logging.getLogger(__name__)

OUTPUTS = ("rows", "errors", "pruned")

# Each partition is written by one task and holds about two million rows at depth 1. The partition
# count is fixed by the first run.
REPOS_PER_PARTITION = 10_000
MIN_PARTITIONS = 8

PATH_ROW_COLUMNS = {"repo_id": "bigint", **walk.PATH_COLUMNS}
OUTPUT_COLUMNS = {
    "rows": PATH_ROW_COLUMNS,
    "errors": {"repo_id": "bigint", **walk.ERROR_COLUMNS},
    "pruned": {"row_index": "bigint"} | PATH_ROW_COLUMNS,
    # Every URL attempted for a repository, including its root. A restart uses this to identify
    # completed repositories. A refresh uses it to find the repositories that depend on a URL and
    # the `refetches` they have already processed. The last two columns are only set for roots.
    "visits": {
        "repo_id": "bigint",
        "url": "string",
        "depth": "int",
        "outcome": "string",
        "refetches": "bigint",
        "num_plain_fields": "bigint",
        "num_url_fields": "bigint",
    },
}


@dataclass(frozen=True)
class Collection:
    """A multi-repository walk whose `outputs` are written directly to CSV under one directory."""

    spark: SparkSession
    folder: str | None
    api_prefix: str = API_PREFIX
    max_depth: int = 1
    outputs: Sequence[str] = OUTPUTS
    allowed_keys: Sequence[str] = ALLOWED_KEYS
    pruned_paths: Sequence[str] = PRUNED_PATHS

    def export(self, repo_names: DataFrame, responses: DataFrame) -> None:
        """Walk the listed repositories and overwrite all existing output."""
        link_walk = self._walk(repo_names, responses)
        layout = self._new_layout(repo_names)
        tables = _tables(
            layout, _with_null_refetches(link_walk.outcomes()), link_walk.documents()
        )
        with self._exports.staging("walk") as staging_dir:
            self._write_parts(f"{staging_dir}/walk", tables, range(layout["num_parts"]))
            files.write_text(
                self.spark, f"{staging_dir}/walk/{MANIFEST}", json.dumps(layout)
            )

    def collect(
        self, repo_names: DataFrame, responses: DataFrame, num_batches: int
    ) -> None:
        """Walk the listed repositories that are not yet saved, committing partitions in batches.

        Responses are looked up once for all batches and cached in the output directory, so extra
        batches and restarts cause no additional scans. Renamed repositories are walked again, and
        those no longer listed are deleted. Changing the settings starts a new walk.
        """
        if num_batches < 1:
            raise ValueError("num_batches must be at least 1")
        self._exports.complete_switch()
        if self.is_empty() or not self._settings.items() <= self._layout().items():
            with self._exports.staging("walk") as staging_dir:
                layout_json = json.dumps(self._new_layout(repo_names, num_batches))
                files.write_text(
                    self.spark, f"{staging_dir}/walk/{MANIFEST}", layout_json
                )
        pending_repos = materialize(self._unsaved(repo_names, self._roots()))
        outdated_repos, parts = self._outdated(repo_names, pending_repos)
        if not parts:
            return
        pending_documents = self._looked_up(pending_repos, responses).join(
            pending_repos, "repo_id", "semi"
        )
        batches = [
            parts[offset::num_batches] for offset in range(min(num_batches, len(parts)))
        ]
        for batch_number, batch in enumerate(batches, start=1):
            documents = _with_null_refetches(
                pending_documents.filter(col("part").isin(batch))
            )
            self._replace(batch, outdated_repos, documents, documents)
            log.info("saved batch %d of %d", batch_number, len(batches))

    def refresh(
        self, repo_names: DataFrame, responses: DataFrame, refetches: DataFrame
    ) -> None:
        """Walk repositories that are new or that attempted a URL with unprocessed refetches.

        Only the affected partitions are rewritten, using the saved walk's output and pruning
        settings.
        """
        if self._layout()["walked"] != self._settings["walked"]:
            raise ValueError(
                f"{self._exports.folder} was walked with another depth, API prefix or allow-list. "
                "Refresh it with those, or export it anew."
            )
        self._exports.complete_switch()
        fetches_by_url = refetches.select("url", "fetch_id").distinct().groupBy("url")
        refetch_hashes = materialize(
            fetches_by_url.agg(*named_columns(refetches="bit_xor(xxhash64(fetch_id))"))
        )
        saved_visits = self._read("visits").selectExpr(
            "repo_id", "url", "refetches AS seen"
        )
        stale_visits = salted_lookup(
            saved_visits, refetch_hashes, ["url"], how="inner"
        ).filter("NOT seen <=> refetches")
        pending_repos = materialize(
            self._unsaved(
                repo_names, self._roots().join(stale_visits, "repo_id", "anti")
            )
        )
        outdated_repos, parts = self._outdated(repo_names, pending_repos)
        if parts:
            link_walk = self._walk(
                pending_repos, merge_refetches(self.arranged(responses), refetches)
            )
            visits = salted_lookup(
                link_walk.outcomes(), refetch_hashes, ["url"], spread_by=["repo_id"]
            )
            self._replace(parts, outdated_repos, visits, link_walk.documents())

    def arranged(self, responses: DataFrame) -> DataFrame:
        """Bucket the responses by URL if this walk needs it. The result can be reused across steps."""
        if buckets.count(responses, "url"):
            return responses
        # Bodies are parsed in their input partitions, so bucketing improves parallelism when there
        # are only a few large splits.
        needs_buckets = self.max_depth > 1 or leaves_cores_idle(responses)
        return bucket_by_url(responses) if needs_buckets else responses

    def is_empty(self) -> bool:
        """Return True if no walk has been started in the output directory."""
        return not self._exports.has("walk")

    def rows(self) -> DataFrame:
        """Read the saved path table."""
        return self._read("rows")

    def errors(self) -> DataFrame:
        """Read the saved log of links that could not be followed."""
        return self._read("errors")

    def pruned(self) -> DataFrame:
        """Read the pruned path table; `row_index` has gaps where rows were removed."""
        return self._read("pruned").select(*PATH_ROW_COLUMNS)

    def report(self) -> DataFrame:
        """Return the root outcome, field counts and CSV row counts for each saved repository."""
        return summarize_walks(self._roots(), self.rows(), self.errors(), self.pruned())

    @cached_property
    def _exports(self) -> ExportStore:
        return ExportStore(self.spark, self.folder)

    @property
    def _settings(self) -> dict:
        walk_settings = [self.api_prefix, self.max_depth, list(self.allowed_keys)]
        return {
            "walked": walk_settings,
            "outputs": list(self.outputs),
            "pruned": list(self.pruned_paths),
        }

    def _new_layout(self, repo_names: DataFrame, min_parts: int = 1) -> dict:
        num_parts = max(
            MIN_PARTITIONS, min_parts, ceil(repo_names.count() / REPOS_PER_PARTITION)
        )
        return {**self._settings, "num_parts": num_parts, "id": uuid4().hex}

    def _layout(self) -> dict:
        return self._exports.manifest("walk")

    def _read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        if name not in ("visits", *self._layout()["outputs"]):
            raise FileNotFoundError(
                f"the walk in {self._exports.folder} has no output {name}"
            )
        saved_parts = self._exports.partitions("walk")
        selected_parts = (
            saved_parts
            if parts is None
            else saved_parts.keys() & {f"part={part}" for part in parts}
        )
        paths = [f"{saved_parts[part]}/{part}/{name}" for part in selected_parts]
        file_format = _get_output_format(name)
        options = files.READ_OPTIONS[file_format]
        return self.spark.read.load(
            paths, file_format, to_ddl(OUTPUT_COLUMNS[name]), **options
        )

    def _roots(self) -> DataFrame:
        return self._read("visits").filter(_is_root())

    def _unsaved(self, repo_names: DataFrame, roots: DataFrame) -> DataFrame:
        root_urls = repo_names.withColumn("url", root_url("full_name", self.api_prefix))
        return root_urls.join(roots, ["repo_id", "url"], "anti")

    def _outdated(
        self, repo_names: DataFrame, pending_repos: DataFrame
    ) -> tuple[DataFrame, list[int]]:
        """Return the repositories that are pending or no longer listed, and their partition ids."""
        removed_repos = (
            self._roots().select("repo_id").join(repo_names, "repo_id", "anti")
        )
        outdated_repos = materialize(
            pending_repos.select("repo_id").union(removed_repos)
        )
        return outdated_repos, sorted(
            measure(
                outdated_repos, parts=collect_set(_partition_id(self._layout()))
            ).parts
        )

    def _walk(self, repo_names: DataFrame, responses: DataFrame) -> LinkWalk:
        settings = self.api_prefix, self.max_depth, self.allowed_keys
        return LinkWalk.of_repositories(repo_names, self.arranged(responses), *settings)

    def _looked_up(self, pending_repos: DataFrame, responses: DataFrame) -> DataFrame:
        """Return the partitioned documents for `pending_repos`.

        Reuses the lookup cached by an interrupted run of this walk if it covers all of them.
        """
        layout = self._layout()
        lookup_cache = ExportStore(self.spark, f"{self._exports.folder}/_lookup")
        walk_id = layout["id"]
        cached_roots = (
            lookup_cache.read(walk_id).filter(_is_root())
            if lookup_cache.has(walk_id)
            else None
        )
        if (
            cached_roots is None
            or not self._unsaved(pending_repos, cached_roots).isEmpty()
        ):
            lookup_cache.replace(
                **{
                    walk_id: _repartition_by_repo(
                        self._walk(pending_repos, responses).documents(), layout
                    )
                }
            )
        return lookup_cache.read(walk_id)

    def _replace(
        self,
        parts: list[int],
        outdated_repos: DataFrame,
        visits: DataFrame,
        documents: DataFrame,
    ) -> None:
        """Rewrite the given partitions, replacing the rows of `outdated_repos` with new results."""
        layout = self._layout()
        tables = _tables(layout, visits, documents)
        if self._exports.partitions("walk").keys() & {f"part={part}" for part in parts}:
            for name, new_rows in tables.items():
                unchanged_rows = self._read(name, parts).join(
                    outdated_repos, "repo_id", "anti"
                )
                tables[name] = new_rows.unionByName(
                    _repartition_by_repo(unchanged_rows, layout)
                )
        with self._exports.staging("walk") as staging_dir:
            self._write_parts(f"{staging_dir}/walk", tables, parts)

    def _write_parts(
        self, output_dir: str, tables: dict[str, DataFrame], parts: Sequence[int]
    ) -> None:
        """Write each table partitioned by `part`, then move it into the partition directories."""

        def write_table(name: str) -> None:
            file_format = _get_output_format(name)
            columns = OUTPUT_COLUMNS[name]
            temp_dir = f"{output_dir}/_{name}"
            sort_cols = [
                column for column in ("repo_id", "row_index") if column in columns
            ]
            sorted_rows = tables[name].sortWithinPartitions("part", *sort_cols)
            options = files.WRITE_OPTIONS[file_format]
            sorted_rows.write.partitionBy("part").save(temp_dir, file_format, **options)
            written_parts = set(files.list_names(self.spark, temp_dir))
            for part in (f"part={part_id}" for part_id in parts):
                target_dir = f"{output_dir}/{part}/{name}"
                if part in written_parts:
                    files.rename(self.spark, f"{temp_dir}/{part}", target_dir)
                elif file_format == "csv":
                    files.write_text(
                        self.spark, f"{target_dir}/empty.csv", ",".join(columns) + "\n"
                    )
                else:
                    files.make_dirs(self.spark, target_dir)

        run_in_parallel(self.spark, [partial(write_table, name) for name in tables])


def export_walk(
    walked: LinkWalk, output_dir: str | None, pruned_paths: Sequence[str] = ()
) -> ExportStore:
    """Export a walk's `rows` and `errors` as CSV, excluding rows that match `pruned_paths`."""
    rows = prune_paths(walked.rows(), pruned_paths)
    return publish(
        output_dir,
        "csv",
        rows=rows,
        errors=walk.build_error_log(walked.visits, walked.key),
    )


def summarize_walks(
    roots: DataFrame, rows: DataFrame, errors: DataFrame, kept: DataFrame
) -> DataFrame:
    """Count each visited root's fields, path rows, failed links and rows left after pruning."""
    report = roots.selectExpr(
        "repo_id", "outcome AS root_outcome", "num_plain_fields", "num_url_fields"
    )
    tables_to_count = {"num_rows": rows, "num_errors": errors, "num_kept_rows": kept}
    for count_col, table in tables_to_count.items():
        counts = table.groupBy("repo_id").agg(count("*").alias(count_col))
        report = report.join(counts, "repo_id", "left")
    return report.fillna(0, list(tables_to_count))


def _tables(
    layout: dict, visits: DataFrame, documents: DataFrame
) -> dict[str, DataFrame]:
    """Build the output tables with one task per partition. Path rows are generated in that task."""
    rows = walk.build_path_rows(_repartition_by_repo(documents, layout))
    visits = _repartition_by_repo(visits, layout)
    pruned_rows = prune_paths(rows, layout["pruned"])
    tables = {
        "rows": rows,
        "errors": walk.build_error_log(visits),
        "pruned": pruned_rows,
        "visits": visits,
    }
    output_names = (*layout["outputs"], "visits")
    partition_col = _partition_id(layout).alias("part")
    return {
        name: tables[name].select(*OUTPUT_COLUMNS[name], partition_col)
        for name in output_names
    }


def _partition_id(layout: dict) -> Column:
    return pmod(F.hash("repo_id"), lit(layout["num_parts"]))


def _repartition_by_repo(rows: DataFrame, layout: dict) -> DataFrame:
    return rows.withColumn("part", _partition_id(layout)).repartitionById(
        layout["num_parts"], "part"
    )


def _with_null_refetches(visits: DataFrame) -> DataFrame:
    return visits.withColumn("refetches", expr("bigint(NULL)"))


def _is_root() -> Column:
    return col("depth") == START_DEPTH


def _get_output_format(name: str) -> str:
    return "csv" if name in OUTPUTS else "parquet"
