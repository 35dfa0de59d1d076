"""Every report with reference SQL returns what its SQL states, at sf0.01."""

import os

import pytest

from tests.support import data_dir, diff_rows, duckdb_rows, spark_rows
from triplake.plans import reports
from triplake.plans.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, name):
    root = os.path.join(data_dir(), "sf0.01")
    got = spark_rows(getattr(reports, name)(spark, root))
    want = duckdb_rows(SQL[name], root)
    assert diff_rows(got, want) == []
