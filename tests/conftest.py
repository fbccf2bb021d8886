import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from forgepulse.cli import discover_jobs
from forgepulse.runtime import session_builder
from tests import tricky_data

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("forgepulse-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.showConsoleProgress", "false")
        # On tiny tables, compiling and explaining query plans takes longer than executing them.
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        # A large, half-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tricky_dir(tmp_path_factory) -> str:
    return tricky_data.write(tmp_path_factory.mktemp("tricky"))


@pytest.fixture(scope="session", params=["generated", "tricky"])
def data_dir(request) -> str:
    """Run each comparison on both realistic generated data and a small edge-case dataset."""
    if request.param == "tricky":
        return request.getfixturevalue("tricky_dir")
    return str(request.getfixturevalue("data_root") / "sf0.01")


@pytest.fixture(scope="module")
def outputs(request, spark, data_dir):
    """Map each `job` used by the module's selected tests to a future of its Arrow output.

    Jobs run concurrently because a single job on small tables leaves most cores idle.
    """

    def run_job(job_name):
        return discover_jobs()[job_name](spark, data_dir).toArrow()

    tests = [test for test in request.session.items if "outputs" in test.fixturenames]
    job_names = [
        test.callspec.params["job"] for test in tests if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        job_name: pool.submit(run_job, job_name)
        for job_name in dict.fromkeys(job_names)
    }
    pool.shutdown(cancel_futures=True)
