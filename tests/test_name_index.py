"""Searching products by the index of their names, and tables that are built once."""

import os
import random

import pytest
from shoplens.sources.derived import derived


def test_a_derived_table_is_built_once_until_its_input_changes(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/in")
    built = []

    def build(path):
        built.append(path)
        spark.read.parquet(f"{scratch}/in").write.parquet(path)

    first = derived(spark, "copy", [f"{scratch}/in"], build)
    assert derived(spark, "copy", [f"{scratch}/in"], build) == first and len(built) == 1
    spark.range(2).write.mode("append").parquet(f"{scratch}/in")
    assert spark.read.parquet(derived(spark, "copy", [f"{scratch}/in"], build)).count() == 5 and len(built) == 2
    assert os.path.exists(first)
