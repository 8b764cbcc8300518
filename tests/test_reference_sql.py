"""Every batch report equals its reference SQL, on regular and on deliberately dirty tables."""

import os

import pytest

from monutally.plans import batch
from monutally.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duckdb_over, spark_rows, sql_rows


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, data_root, table_set, name):
    tables = os.path.join(data_root, table_set)
    got = spark_rows(getattr(batch, name)(spark, tables))
    expected = sql_rows(duckdb_over(tables), REFERENCE_SQL[name])
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql_on_odd_rows(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd table set next to the scale folders")
    got = spark_rows(getattr(batch, name)(spark, tables))
    expected = sql_rows(duckdb_over(tables), REFERENCE_SQL[name])
    assert got == expected, diff(got, expected)
