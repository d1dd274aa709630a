"""Tests comparing each SQL-expressible job with its reference SQL on sample, adversarial and empty data."""

from functools import partial

import pytest

from ledgerloom.catalog import CATALOG
from ledgerloom.session import run_concurrently
from ledgerloom.sql_definitions import load_sql_definitions
from tests.comparing import assert_same_table, query_export

SQL_DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("job", SQL_DEFINITIONS)
def test_job_matches_reference_sql(
    spark, sample_export, hostile_export, empty_export, job
):
    def assert_matches_sql(export: str) -> None:
        assert_same_table(
            CATALOG[job](spark, export), query_export(export, SQL_DEFINITIONS[job])
        )

    run_concurrently(
        spark,
        (
            partial(assert_matches_sql, e)
            for e in (sample_export, hostile_export, empty_export)
        ),
    )
