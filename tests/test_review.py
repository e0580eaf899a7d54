"""Release-review jobs on small made-up histories with results worked out by hand."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from keelson.operators import prepare as P
from keelson.plans import review, scoring
from keelson.sources.tables import Store, read_table

NOON = datetime(2026, 3, 10, 12)
REQUESTS = "request_id long, ts timestamp, model string, route string, status string, latency_ms double"
RUNS = ("run_id string, experiment string, run_name string, start_time timestamp, params map<string,string>, "
        "metrics map<string,double>, tags map<string,string>")


def at(**kw):
    return NOON + timedelta(**kw)


def test_label_delay_counts_the_first_arrival(spark):
    rows = [(i, "m", NOON) for i in (1, 2, 3, 4)] + [(1, "m", NOON), (5, "m", at(days=1))]
    seen = [(1, at(seconds=10)), (1, at(seconds=99)), (2, at(seconds=-4)), (3, at(seconds=20)), (77, NOON)]
    labelled = spark.createDataFrame(rows, "row_id long, model string, observed_ts timestamp")
    out = review.label_delay(labelled, spark.createDataFrame(seen, "row_id long, known_ts timestamp")).collect()
    got = {r["day"].day: tuple(r)[2:] for r in out}
    assert got == {10: (4, 3, 10.0, pytest.approx(18.0), 20.0), 11: (1, 0, None, None, None)}


def test_inference_runs_beside_requests(spark):
    def run(latency, tags, experiment="exp/m"):
        return ("r", experiment, "inference", NOON, {}, {"inference_latency_ms": latency}, tags)

    runs = spark.createDataFrame(
        [run(10.0, {"route": " Primary"}), run(20.0, {"route": "primary", "model": "m"}), run(float("nan"), {"route": "primary"}),
         run(5.0, {})], RUNS)
    req = spark.createDataFrame(
        [(1, NOON, "m", "primary", "200", 30.0), (2, NOON, "m", "primary", "500", 90.0), (3, NOON, "m", "canary", "200", 7.0)], REQUESTS)
    got = {r["route"]: tuple(r)[3:] for r in review.inference_run_latency(runs, req).collect()}
    assert got == {"primary": (2, 1, 15.0, 30.0, pytest.approx(19.0), 30.0), "canary": (0, 1, None, 7.0, None, 7.0)}


def test_release_impact_splits_at_the_release(spark):
    deployments = spark.createDataFrame(
        [(1, NOON, "m", "promote"), (2, at(days=9), "m", "rollback"), (3, NOON, "m", "publish_canary")],
        "seq long, ts timestamp, model string, action string")
    req = spark.createDataFrame([
        (1, at(hours=-24), "m", "primary", "200", 10.0), (2, at(seconds=-1), "m", "primary", "500", 10.0),
        (3, NOON, "m", " PRIMARY", "200", None), (4, at(hours=24), "m", "primary", "500", 1.0),
        (5, at(hours=-25), "m", "primary", "500", 1.0), (6, NOON, "m", "canary", "500", 1.0), (7, NOON, "other", "primary", "500", 1.0),
    ], REQUESTS)
    got = {r["seq"]: r for r in review.release_impact(deployments, req).collect()}
    assert sorted(got) == [1, 2]
    assert (got[1]["n_before"], got[1]["err_before"], got[1]["n_after"], got[1]["err_after"]) == (2, 0.5, 1, 0.0)
    assert got[1]["p50_before"] is not None and got[1]["p50_after"] is None
    assert (got[2]["n_before"], got[2]["n_after"], got[2]["err_after"]) == (0, 0, None)


def test_canary_traffic_steps_ignore_repeats(spark):
    samples = spark.createDataFrame(
        [(at(minutes=m), "canary_traffic_percent", {"model": "m"}, v) for m, v in
         [(0, 10.0), (1, 10.0), (2, 25.0), (2, 10.0), (3, float("nan")), (24 * 60, 25.0)]] + [(NOON, "other", {"model": "m"}, 1.0)],
        "ts timestamp, metric string, labels map<string,string>, value double")
    deployments = spark.createDataFrame(
        [(1, at(minutes=-5), "m", 3, "publish_canary"), (2, at(minutes=1), "m", 4, "promote")],
        "seq long, ts timestamp, model string, version int, action string")
    req = spark.createDataFrame([
        (1, NOON, "m", "primary", "200", 1.0), (2, at(seconds=90), "m", "Canary", "500", 1.0), (3, at(days=3), "m", "canary", "200", 1.0),
        (4, at(hours=-1), "m", "canary", "200", 1.0), (5, NOON, "m", None, "200", 1.0)], REQUESTS)
    rows = sorted(review.canary_traffic_history(samples, deployments, req).collect(), key=lambda r: r["from_ts"])
    assert [tuple(r)[1:] for r in rows] == [
        (at(minutes=-5), NOON, None, 3, 0, None), (NOON, at(minutes=2), 10.0, 3, 2, 0.5), (at(minutes=2), None, 25.0, 3, 1, 1.0)]


def test_model_card_lists_stays_in_order(spark):
    events = spark.createDataFrame(
        [(1, NOON, "m", 1, "a", "None"), (2, at(hours=1), "m", 1, "a", " staging"), (3, at(hours=2), "m", 1, "b", "Staging")],
        "seq long, ts timestamp, model string, version int, run_id string, stage string")
    runs = spark.createDataFrame([("b", "exp/m", "t", NOON, {"epochs": " 15\t"}, {"test_auc": float("nan"), "test_acc": 0.5}, {})], RUNS)
    scaler = spark.createDataFrame([("m", 1, "f1", 1, 2.0, 3.0), ("m", 1, "f0", 0, 1.0, 1.0), ("m", 1, "f0", 0, 1.0, 1.0)],
                                   "model string, version int, feature string, position int, mean double, scale double")
    (card,) = review.model_card(events, runs, scaler).collect()
    assert (card["run_id"], card["epochs"], card["dropout"], card["test_auc"], card["test_acc"]) == ("b", "15", None, None, 0.5)
    assert (card["stage"], card["stages"], card["entered"]) == ("Staging", ["None", "Staging"], [NOON, at(hours=1)])
    assert (card["scaler_features"], card["scaler_means"], card["scaler_scales"]) == (["f0", "f1"], [1.0, 2.0], [1.0, 3.0])


def test_inference_runs_are_logged_once(spark, small, scratch):
    first = review.run_log_inference_runs(spark, small, scratch).count()
    again = review.run_log_inference_runs(spark, small, scratch).count()
    appended = spark.read.parquet(Store(spark, small, scratch).appended_path("tracking_runs"))
    assert 0 < first == again == appended.count() == appended.select("run_id").distinct().count()


def test_versions_agree_with_themselves(spark, small):
    deployments = read_table(spark, small, "deployments").filter("trim(lower(route)) = 'primary'")
    twins = deployments.unionByName(deployments.selectExpr(*[
        "'canary' AS route" if c == "route" else c for c in deployments.columns]))
    raw = read_table(spark, small, "served_requests").dropDuplicates(["request_id"])
    rows = review.shadow_compare(spark, review.REQ.with_validation(raw), twins, read_table(spark, small, "scaler_params"),
                                 read_table(spark, small, "layer_weights")).collect()
    assert rows and all((r["n_flipped"], r["mean_abs_diff"], r["max_abs_diff"]) == (0, 0.0, 0.0) for r in rows)


def test_production_quality_uses_the_version_of_the_time(spark, small):
    labelled, scaler, weights = (read_table(spark, small, t) for t in ("labelled_rows", "scaler_params", "layer_weights"))
    newest = scoring.artefact_versions(scaler, weights).groupBy("model").agg(F.max("version").alias("version"))
    deployments = newest.select(F.lit(1).alias("seq"), F.lit(NOON - timedelta(days=9999)).alias("ts"), "model",
                                F.lit(" Primary").alias("route"), F.col("version").alias("source_version"))
    got = review.production_quality(spark, labelled, deployments, scaler, weights).collect()
    scored = scoring.score_rows(spark, P.usable_rows(labelled), scaler, weights).toPandas()
    assert sum(r["n"] for r in got) == len(scored)
    assert sum(r["positives"] for r in got) == scored["label"].sum()
    assert sum(r["n"] * r["accuracy"] for r in got) == pytest.approx((scored["label"] == scored["predicted"]).sum())
