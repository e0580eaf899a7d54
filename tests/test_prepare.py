"""Validation, splitting, scaling and metrics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from keelson.operators import prepare as P


def test_split_sizes():
    assert P.split_sizes(10_000) == (8000, 500, 1500)


def test_split_in_many_buckets(spark):
    rows = spark.range(2000).select(F.col("id").alias("row_id"), (F.col("id") % 2).cast("string").alias("model"))
    from keelson.operators.ranks import row_numbers
    import keelson.operators.prepare as prep

    out = prep.assign_splits(rows)
    got = {m: c for m, c in out.groupBy("model", "split").count().rdd.map(lambda r: ((r[0], r[1]), r[2])).collect()}
    assert got[("0", "test")] == 150 and got[("0", "val")] == 50 and got[("0", "train")] == 800
    assert row_numbers(rows, ["model"], ["row_id"]).agg(F.max("row_num")).first()[0] == 999


def test_scaler_example(spark):
    df = spark.createDataFrame([("m", float(v)) for v in (1, 2, 3, 4)] + [("m", float("nan")), ("m", None)],
                               "model string, f0 double")
    s = P.fit_scaler(df, features=["f0"]).first()
    assert (s.n, s.mean) == (4, 2.5) and s.scale == pytest.approx(1.118034, abs=1e-6)
    out = P.standardise(df, P.scaler_arrays(P.fit_scaler(df, features=["f0"]), ["model"]), ["model"], ["f0"])
    vals = [r.f0 for r in out.collect()]
    assert sorted(v for v in vals if v is not None and not np.isnan(v)) == pytest.approx(
        [-1.341641, -0.447214, 0.447214, 1.341641], abs=1e-6)
    assert sum(v is None for v in vals) == 1 and sum(v is not None and np.isnan(v) for v in vals) == 1


def test_constant_feature_scale_is_one(spark):
    df = spark.createDataFrame([("m", 5.0)] * 3, "model string, f0 double")
    assert P.fit_scaler(df, features=["f0"]).first().scale == 1.0


def test_csv_round_trip_and_assembly(spark, scratch):
    from keelson.sources.files import read_csv, write_csv_splits

    df = spark.createDataFrame([(1, "train", 0.5, 1), (2, "test", -1.25, 0)], "row_id long, split string, f0 double, target long")
    write_csv_splits(df, f"{scratch}/splits")
    back = read_csv(spark, f"{scratch}/splits", "row_id long, f0 double, target long, split string")
    assert sorted(back.collect()) == sorted(df.select("row_id", "f0", "target", "split").collect())
    a = P.assemble_features(df, ["f0"]).first()
    assert a.x == [0.5] and a.y == 1 and "f0" not in P.assemble_features(df, ["f0"]).columns
