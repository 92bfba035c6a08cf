"""Check that every job with a reference SQL query returns exactly that query's rows on every test dataset."""

import pytest

from hamgam.cli import discover_jobs
from hamgam.expected import expected_sql, find_sql_files
from tests.helpers import assert_same_rows, load_duckdb_tables


@pytest.mark.slow
@pytest.mark.parametrize("job", find_sql_files())
def test_job_output_matches_reference_sql(spark, on_all_table_sets, job):
    def assert_matches_sql(data_dir: str) -> None:
        expected = load_duckdb_tables(data_dir).sql(expected_sql(job))
        result_df = discover_jobs()[job](spark, data_dir)
        assert result_df.columns == list(expected.columns)
        assert_same_rows(result_df, expected.fetchall())

    on_all_table_sets(assert_matches_sql)
