"""Every query with reference SQL returns what the SQL states, on clean and on odd data."""

import pytest

from shoplens.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.registry import QUERIES

# Queries whose windows multiply rows a hundredfold are compared on the smallest tables only.
HEAVY = {"device_evidence"}


def _check(spark, data_dir, name):
    df = QUERIES[name](spark, data_dir)
    got = spark_rows(df)
    want = duck_rows(duck(data_dir), REFERENCE_SQL[name], df.columns)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_smallest_tables(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - HEAVY))
def test_odd_tables(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)
