"""Intervals of log positions, against plain sets."""

import random

import pytest
from pyspark.sql import functions as F

from shoplens.sources import positions
from tests.helpers import rows


def plain_intervals(taken):
    out = []
    for part, at in sorted(taken):
        if out and out[-1][0] == part and out[-1][2] == at - 1:
            out[-1][2] = at
        else:
            out.append([part, at, at])
    return [tuple(x) for x in out]


@pytest.mark.parametrize("bits", [2, 20])
def test_every_position_is_taken_once(spark, scratch, monkeypatch, bits):
    """Batches with gaps, copies within and across batches, very early replays and one batch that is run twice."""
    monkeypatch.setattr(positions, "BLOCK_BITS", bits)
    rng, seen = random.Random(bits), set()
    for n in range(4):
        batch = [(rng.randrange(2), rng.randrange(max(0, 15 * n - 10), 15 * n + 20)) for _ in range(40)] + [(0, n), (None, None)]
        df = spark.createDataFrame(batch, "part int, at bigint")
        for _ in range(2 if n == 2 else 1):
            found = []
            positions.take_once(df, n, scratch, F.col("part"), F.col("at"), lambda fresh: found.extend(map(tuple, fresh.collect())))
            assert sorted(set(found) - {(None, None)}) == sorted(set(batch) - seen - {(None, None)}) and (None, None) in found
        seen |= set(batch) - {(None, None)}
        stored = spark.read.parquet(f"{scratch}/after-{n}")
        assert rows(stored, "part", "first", "last") == sorted(plain_intervals(seen), key=repr)


def test_a_log_without_gaps_is_one_interval(spark):
    everything = spark.range(3_000_000).select(F.lit(0).alias("part"), F.col("id").alias("at"))
    taken = positions.with_positions(spark.createDataFrame([], positions.INTERVALS), everything)
    assert rows(taken, "part", "first", "last") == [(0, 0, 2_999_999)]
