"""Tests for invariants common to all jobs and for the CLI that runs them."""

import pytest

from forgepulse import cli
from forgepulse.sources.schemas import TABLE_SCHEMAS
from tests.support import parse_utc, write_landing_tables, get_single_row

# These reports return a fixed number of rows, even for empty input.
FIXED_ROW_COUNTS = {
    "archive_validation": 5,
    "endpoint_coverage": 7,
    "feature_correlations": 55,
    "feature_profile": 64,
    "indicator_screening": 63,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_landing_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.mark.parametrize("job", cli.discover_jobs())
def test_job_runs_on_empty_tables(outputs, job):
    assert outputs[job].result().num_rows == FIXED_ROW_COUNTS.get(job, 0)


def test_cli_passes_options_and_writes_output(spark, tmp_path, capsys):
    data_dir = write_landing_tables(
        tmp_path, repos=[{"repo_id": 1, "pushed_at": parse_utc("2026-01-01")}]
    )
    options = f"--data-dir {data_dir} --output-dir {tmp_path}/out --as-of 2026-01-11T00:00+01:00"
    cli.run(spark, cli.build_parser().parse_args(["root_features", *options.split()]))
    assert (
        get_single_row(spark.read.parquet(capsys.readouterr().out.strip()))[
            "days_since_push"
        ]
        == 9
    )
