"""Check each job that reads raw JSON against its pure Python reference implementation."""

import pytest

from forgepulse.cli import discover_jobs
from tests.slow_crawl import SlowCrawl, strip_container_previews
from tests.support import assert_same_rows

JOBS = [name for name in discover_jobs() if hasattr(SlowCrawl, name)]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference(outputs, data_dir, job):
    expected = getattr(SlowCrawl(data_dir), job)()
    assert expected
    assert_same_rows(strip_container_previews(outputs[job].result()), expected)


@pytest.mark.parametrize(
    ("name", "max_depth"),
    [
        ("flatten_json", 0),
        ("flatten_json", 9),
        ("deep_walk", 0),
        ("deep_walk", 2),
        ("deep_walk", 5),
        ("walk_error_log", 3),
    ],
)
def test_job_matches_reference_with_custom_max_depth(
    spark, tricky_dir, name, max_depth
):
    expected = getattr(SlowCrawl(tricky_dir), name)(max_depth)
    assert_same_rows(
        strip_container_previews(
            discover_jobs()[name](spark, tricky_dir, max_depth=max_depth)
        ),
        expected,
    )
