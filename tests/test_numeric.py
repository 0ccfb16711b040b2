"""Exact rounding helpers against Python's decimal arithmetic."""

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cargoflow.functions.numeric import clamp, round_half_away, round_half_even, round_like_pandas

pairs = st.lists(
    st.tuples(st.integers(-10**15, 10**15), st.integers(-10**9, 10**9)), min_size=1, max_size=40
)


def _expected(n, d, places, mode):
    if d == 0:
        return None
    return float((Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=mode))


@settings(max_examples=25, deadline=None)
@given(pairs)
def test_round_half_away_and_even_are_exact(spark, rows):
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select(
        round_half_away(F.col("n"), F.col("d"), 2).alias("a"),
        round_half_even(F.col("n"), F.col("d"), 1).alias("e"),
    ).collect()
    for (n, d), r in zip(rows, got):
        assert r["a"] == _expected(n, d, 2, ROUND_HALF_UP)
        assert r["e"] == _expected(n, d, 1, ROUND_HALF_EVEN)


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (-5, 1000), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(round_half_away(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.13, -0.13, 0.01, -0.01, 0.33]


def test_pandas_style_rounding_scales_the_double(spark):
    # 1.015 is stored just below 1.015, so scaling then rounding half to even gives 1.01
    values = [1.015, 2.675, 0.125, 0.375, 1234.5678, -2.5, 33.335]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_like_pandas(F.col("x"), 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]
    assert got[0] == 1.01


def test_clamp_keeps_null_and_type(spark):
    df = spark.createDataFrame([(None,), (-3,), (4,), (9,)], "x int")
    out = df.select(clamp(F.col("x"), "int", lower=1, upper=5).alias("c"))
    assert out.schema["c"].dataType.simpleString() == "int"
    assert [r[0] for r in out.collect()] == [None, 1, 4, 5]
