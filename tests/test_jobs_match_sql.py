"""Check that each job with a reference SQL query returns the same schema and rows as DuckDB."""

import pytest

from forgepulse.plans import sql
from tests.support import assert_same_rows, run_reference_sql


@pytest.mark.parametrize("job", sql.names())
def test_job_matches_reference_sql(outputs, data_dir, job):
    actual = outputs[job].result()
    expected = run_reference_sql(job, data_dir)
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
