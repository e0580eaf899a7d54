"""Running totals over value ranges must equal a plain sequential computation."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import Window
from pyspark.sql import functions as F

from keelson.operators.ranks import exact_quantiles, row_numbers, running_totals, value_range


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(1)
    rows = [("g1" if i % 3 else "g2", float(v), int(c)) for i, (v, c) in
            enumerate(zip(rng.permutation(500), rng.integers(1, 5, 500)))]
    df = spark.createDataFrame(rows, "g string, v double, c long")
    out = running_totals(df, ["g"], ["v"], ["c"], with_next=True).collect()
    for g in ("g1", "g2"):
        mine = sorted([r for r in out if r.g == g], key=lambda r: r.v)
        expect = np.cumsum([r.c for r in mine])
        assert [r.cum_c for r in mine] == list(expect)
        assert all(r.tot_c == expect[-1] for r in mine)
        assert [r._next for r in mine] == [r.v for r in mine[1:]] + [None]


def test_row_numbers_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(i % 2, (i * 7919) % 1000, i) for i in range(400)], "g int, h long, k long")
    out = row_numbers(df, ["g"], ["h", "k"]).collect()
    for g in (0, 1):
        mine = sorted([r for r in out if r.g == g], key=lambda r: (r.h, r.k))
        assert [r.row_num for r in mine] == list(range(len(mine)))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-20, 20), min_size=1, max_size=60))
def test_quantiles_match_definition(spark, values):
    df = spark.createDataFrame([("g", float(v), 1) for v in values], "g string, v double, n long")
    counts = df.groupBy("g", "v").sum("n").withColumnRenamed("sum(n)", "n")
    got = exact_quantiles(counts, ["g"], "v", "n", [(1, 4), (1, 2), (3, 4), (1, 10)]).first()
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    for (num, den), q in zip([(1, 4), (1, 2), (3, 4), (1, 10)], got._q):
        lo, rem = divmod((n - 1) * num, den)
        hi = min(lo + 1, n - 1)
        assert q == pytest.approx(x[lo] + rem / den * (x[hi] - x[lo]))


ODD = [0.0, -0.0, 1e-320, -1e-320, 5e-324, 1e308, -1e308, float("inf"), float("-inf"), float("nan"), None, 1.0, -1.0, 2.0, 1023.9999999]


def test_ranges_follow_the_order_of_values(spark):
    rng = np.random.default_rng(5)
    values = [*ODD, *(rng.normal(0, 1, 300) * 10.0 ** rng.integers(-12, 12, 300)).tolist(), *range(-70, 70)]
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double")
    ranges = [r["r"] for r in df.select("v", value_range(F.col("v")).alias("r")).orderBy("v").collect()]
    assert ranges == sorted(ranges) and len(set(ranges)) > 300


def test_totals_equal_one_window_with_odd_values(spark):
    df = spark.createDataFrame([(i % 2, v, i) for i, v in enumerate(ODD * 4)], "g int, v double, n long")
    plain = Window.partitionBy("g").orderBy("v", "n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = {r["n"]: r["c"] for r in df.withColumn("c", F.sum("n").over(plain)).collect()}
    assert {r["n"]: r["cum_n"] for r in running_totals(df, ["g"], ["v", "n"], ["n"]).collect()} == expected


def test_a_hot_group_is_spread_over_ranges(spark):
    """One group of a table built in memory: no range holds more than a few hundredths of it."""
    df = spark.range(20_000).select(F.lit("hot").alias("g"), (F.randn(3) * 2 + 50).alias("v"))
    sizes = [r["count"] for r in df.groupBy("g", value_range(F.col("v"))).count().collect()]
    assert max(sizes) < 0.03 * 20_000
