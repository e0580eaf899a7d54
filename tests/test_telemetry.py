"""Serving telemetry: bucket quantiles, histograms, counter resets, windows and routing."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keelson.functions.exprs import bucket_quantile, key_bucket
from keelson.operators import telemetry as T
from keelson.plans import serving

LAT = [3, 7, 8, 20, 20, 30, 40, 60, 90, 150]
T0 = dt.datetime(2026, 11, 2, 10, 0, tzinfo=dt.timezone.utc)


def request_rows(spark, rows):
    return spark.createDataFrame(
        rows, "request_id long, ts timestamp, logged_ts timestamp, model string, route string, status string, latency_ms double"
    )


def test_histogram_and_quantiles_example(spark):
    rows = [(i, T0 + dt.timedelta(seconds=i), T0 + dt.timedelta(seconds=i), "m", "primary", "200", float(v))
            for i, v in enumerate(LAT)]
    req = request_rows(spark, rows)
    h = T.latency_histogram(req).first()
    assert h.buckets == [1, 3, 5, 7, 9, 10, 10, 10, 10]
    assert h.n == 10 and h.total_ms == sum(LAT)
    q = T.latency_quantiles(req).first()
    assert (q.p50, q.p90) == (25.0, 100.0)


@pytest.mark.parametrize("buckets,q,expect", [
    ([0, 0, 0, 0, 0, 0, 0, 0, 5], 0.9, 1000.0),
    ([7, 7, 7, 7, 7, 7, 7, 7, 7], 0.9, 4.5),
    ([0] * 9, 0.9, None),
    ([1, 3, 5, 7, 9, 10, 10, 10, 10], 0.75, 62.5),
])
def test_bucket_quantile_cases(spark, buckets, q, expect):
    df = spark.createDataFrame([(buckets,)], "b array<bigint>")
    got = df.select(bucket_quantile(q, "b").alias("v")).first().v
    assert got == (pytest.approx(expect) if expect is not None else None)


def test_counter_reset_example(spark):
    labels = {"model": "m", "instance": "i", "route": "primary", "status": "200", "job": "api"}
    rows = [(T0 + dt.timedelta(seconds=10 * k), "fastapi_requests_total", labels, float(v))
            for k, v in enumerate([0, 10, 25, 5, 15])]
    s = spark.createDataFrame(rows, "ts timestamp, metric string, labels map<string,string>, value double")
    r = T.counter_rate(s).first()
    assert r.increase == 40.0 and r.rate == pytest.approx(40 / 300)


def test_key_hash_example(spark):
    df = spark.range(1).select(key_bucket(F.lit(1), 42, 1 << 31).alias("b"))
    assert df.first().b == 1494077868 % (1 << 31)


def test_raising_percent_only_moves_to_canary(spark, small):
    raw = spark.read.parquet(f"{small}/served_requests.parquet")
    a = {r.request_id: r.route for r in T.assign_routes(raw, 10).collect()}
    b = {r.request_id: r.route for r in T.assign_routes(raw, 30).collect()}
    assert all(b[k] == "canary" for k, v in a.items() if v == "canary")
    share = sum(v == "canary" for v in b.values()) / len(b)
    assert 0.2 < share < 0.4


def test_windowed_counts_match_pandas(spark, small):
    req = serving.requests(spark, small)
    pdf = req.toPandas()
    pdf["ts"] = pd.to_datetime(pdf["ts"], utc=True)
    got = serving.run_request_rate(spark, small).toPandas()
    routed = pdf[pdf["route"].notna()]
    # brute force: a request belongs to the five windows starting in the five minutes up to it
    starts = []
    for _, r in routed.iterrows():
        m = r["ts"].floor("1min")
        for k in range(5):
            starts.append((r["model"], r["route"], r["status"], m - pd.Timedelta(minutes=k)))
    expect = pd.Series(starts).value_counts()
    got["window_start"] = pd.to_datetime(got["window_start"], utc=True)
    mine = {(a, b, c, d): n for a, b, c, d, n in got[["model", "route", "status", "window_start", "n"]].itertuples(index=False)}
    assert len(mine) == len(expect)
    assert all(mine[k] == v for k, v in expect.items())


def test_request_counts_running_total(spark, small):
    out = serving.run_request_counts(spark, small).toPandas().sort_values("window_start")
    for _, g in out.groupby(["model", "route", "status"], dropna=False):
        assert list(g["cumulative"]) == list(g["n"].cumsum())


def test_gauges_skip_nan(spark):
    labels = {"model": "m", "stage": "Production", "instance": "i"}
    rows = [(T0, "model_test_auc", labels, 0.8), (T0 + dt.timedelta(seconds=10), "model_test_auc", labels, float("nan"))]
    s = spark.createDataFrame(rows, "ts timestamp, metric string, labels map<string,string>, value double")
    r = T.gauge_latest(s).first()
    assert r.value == 0.8 and r.stage == "Production"


def test_approx_latency_quantiles_within_rank_error(spark, small):
    got = serving.run_approx_latency_quantiles(spark, small).toPandas()
    req = serving.requests(spark, small).toPandas()
    req = req[req["route"].notna() & req["latency_ms"].notna()]
    req["day"] = pd.to_datetime(req["ts"], utc=True).dt.date
    for _, g in got.iterrows():
        vals = req[(req.model == g.model) & (req.route == g.route) & (req.day == g.day)]["latency_ms"].to_numpy()
        n = len(vals)
        assert n == g.n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert (vals < v).sum() <= (q + 0.01) * n and (vals <= v).sum() >= (q - 0.01) * n
