"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from forgepulse.crawl.policy import Rule
from forgepulse.features.languages import Taxonomy
from forgepulse.functions.times import as_utc
from forgepulse.plans import crawl, features, ingest, insights, models, streams, walks
from forgepulse.runtime import fallback_settings, local_settings, session_builder
from forgepulse.sources.exports import publish
from forgepulse.sources.files import WRITE_OPTIONS

Job = Callable[..., DataFrame]

JOB_MODULES = (walks, crawl, ingest, features, insights, models, streams)


def json_file(path: str) -> object:
    """Read and parse a local JSON file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def rules_file(path: str) -> list[Rule]:
    """Load rules from a JSON file containing an array of objects with the fields of `Rule`."""
    return [Rule(**fields) for fields in json_file(path)]


# `add_argument` options, keyed by the type annotation of the job parameter.
_OPTION_TYPES = {
    int: {"type": int},
    str: {"type": str},
    datetime: {"type": lambda text: as_utc(datetime.fromisoformat(text))},
    Sequence[str]: {"type": str, "nargs": "*"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
    Sequence[Rule]: {"type": rules_file, "metavar": "JSON_FILE"},
    Taxonomy: {"type": json_file, "metavar": "JSON_FILE"},
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return all jobs defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser, generating help text from job signatures and docstrings."""
    parser = argparse.ArgumentParser(prog="forgepulse", description="Run a Spark job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of landed tables"
        )
        subparser.add_argument(
            "--output-dir", help="where to save; without it, rows are only shown"
        )
        subparser.add_argument(
            "--result-format", choices=list(WRITE_OPTIONS), default="parquet"
        )
        for param in inspect.signature(job).parameters.values():
            if param.name not in ("spark", "data_dir", "output_dir"):
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default=param.default,
                    help="default: %(default)s",
                    **_OPTION_TYPES[param.annotation],
                )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job and write its rows to `<output_dir>/result`, or show them if no directory is set."""
    job = args.function
    arg_values = {**vars(args), "spark": spark}
    result_df = job(
        **{name: arg_values[name] for name in inspect.signature(job).parameters}
    )
    if args.output_dir:
        publish(args.output_dir, args.result_format, result=result_df)
        print(f"{args.output_dir}/result")
    else:
        result_df.show(truncate=40)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command line, start Spark and run the job."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("forgepulse").setLevel(logging.INFO)
    spark = session_builder(f"forgepulse {args.job}").getOrCreate()
    with spark, fallback_settings(spark, local_settings(spark)):
        run(spark, args)
