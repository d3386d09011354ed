"""Each job with reference SQL returns exactly the rows DuckDB computes from the same raw tables.

Run over the small folder with nulls, repeated rows and repeated keys, and
over the smallest scale folder.
"""

from __future__ import annotations

import pytest

from labledger.plans import jobs
from labledger.plans.sql import available, reference_sql
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    got = spark_rows(df)
    want = duck_rows(path, reference_sql(name), df.columns)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)


@pytest.mark.parametrize("name", ["top_advanced_students", "scenarios_by_level"])
def test_ordered_reports_keep_their_order(spark, name):
    path = data_dir("odd")
    df = getattr(jobs, name)(spark, path)
    got = spark_rows(df)
    want = duck_rows(path, reference_sql(name), df.columns)
    key = {"top_advanced_students": 5, "scenarios_by_level": 1}[name]
    assert [r[key] for r in got] == [r[key] for r in want]
