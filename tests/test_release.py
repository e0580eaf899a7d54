"""Release gates on both sides of every threshold, version decisions and rollout replay."""

from __future__ import annotations

import datetime as dt

import pytest

from keelson.operators import history as H
from keelson.operators import release as R
from keelson.operators.rollout import release_rollout

W0 = dt.datetime(2026, 11, 3, 12, 0, tzinfo=dt.timezone.utc)


def traffic(spark, primary=(1000, 0), canary=(100, 0), p90=(100.0, 100.0), span_s=300):
    """Requests spread over one window: (successes, errors) per route, latencies at the given p90."""
    rows, rid = [], 0
    for route, (ok, err), lat in (("primary", primary, p90[0]), ("canary", canary, p90[1])):
        for k in range(ok + err):
            rid += 1
            ts = W0 + dt.timedelta(microseconds=int(k * span_s * 1e6 / max(ok + err, 1)))
            rows.append((rid, ts, ts, "m", route, "200" if k < ok else "502", lat))
    return spark.createDataFrame(
        rows, "request_id long, ts timestamp, logged_ts timestamp, model string, route string, status string, latency_ms double")


def aucs(spark, prod=0.80, canary=0.80):
    return spark.createDataFrame([("m", prod, canary)], "model string, auc_prod double, auc_canary double")


def promote(spark, **kw):
    a = kw.pop("aucs", (0.80, 0.80))
    return R.promotion_gate(traffic(spark, **kw), aucs(spark, *a)).first()


def test_base_case_promotes(spark):
    assert promote(spark).promote


@pytest.mark.parametrize("canary,ok", [((6, 0), True), ((5, 0), False)])
def test_traffic(spark, canary, ok):
    assert promote(spark, canary=canary).traffic_ok is ok


@pytest.mark.parametrize("auc,ok", [(0.796, True), (0.794, False), (None, True)])
def test_auc(spark, auc, ok):
    assert promote(spark, aucs=(0.80, auc)).auc_ok is ok


def test_latency(spark):
    # the p90 interpolates inside buckets, so compare routes whose latencies share a bucket shape
    assert promote(spark, p90=(100.0, 100.0)).latency_ok
    assert not promote(spark, p90=(100.0, 300.0)).latency_ok


@pytest.mark.parametrize("primary,canary,ok", [((1000, 0), (999, 1), False), ((995, 5), (995, 5), True),
                                               ((980, 20), (980, 20), False)])
def test_errors(spark, primary, canary, ok):
    assert promote(spark, primary=primary, canary=canary).error_ok is ok


def test_bucket_p90_gates_from_counts(spark):
    g = spark.createDataFrame(
        [("m", W0, 1.0, 1.0, 0.0, 0.0, 131.0, 100.0), ("m", W0 + dt.timedelta(minutes=5), 1.0, 1.0, 0.0, 0.0, 129.0, 100.0)],
        "model string, window_start timestamp, rps_primary double, rps_canary double, err_primary double, "
        "err_canary double, p90_primary double, p90_canary double")
    out = [r.rollback for r in R.rollback_criteria(g).orderBy("window_start").collect()]
    assert out == [True, False]
    p = R.promotion_criteria(g.withColumn("p90_canary", g.p90_primary * 0 + 109.0).withColumn("p90_primary", g.p90_primary * 0 + 100.0))
    assert all(r.latency_ok for r in p.collect())


@pytest.mark.parametrize("primary,bad", [((940, 60), True), ((960, 40), False), ((0, 0), False)])
def test_rollback_errors(spark, primary, bad):
    assert R.rollback_gate(traffic(spark, primary=primary)).first().errors_bad is bad


@pytest.mark.parametrize("canary,stable", [((18, 0), True), ((17, 0), False), ((990, 10), True), ((970, 30), False)])
def test_stability(spark, canary, stable):
    req = traffic(spark, primary=(0, 0), canary=canary, span_s=60)
    out = R.stability_gate(req).filter(f"window_start = timestamp'{(W0 - dt.timedelta(minutes=10)).strftime('%Y-%m-%d %H:%M:%S')}'").first()
    assert out.stable is stable


def deployments(spark, canary, primary, last_good=None):
    rows, seq = [], 0
    for v in canary:
        seq += 1
        rows.append((seq, W0, "m", "canary", v, v, None, "publish_canary"))
    for v in primary:
        seq += 1
        rows.append((seq, W0, "m", "Primary ", v, v, last_good, "promote"))
    return spark.createDataFrame(rows, "seq long, ts timestamp, model string, route string, version int, "
                                       "source_version int, last_good_version int, action string")


def stages(spark):
    return spark.createDataFrame([(1, W0, "m", 3, "r", "Staging")],
                                 "seq long, ts timestamp, model string, version int, run_id string, stage string")


@pytest.mark.parametrize("canary,primary,publish,last_good", [([1], [], 1, None), ([1, 2, 3], [1], 3, 1),
                                                              ([1, 2], [1, 2, 3], 4, 3)])
def test_promotion_plan(spark, canary, primary, publish, last_good):
    r = H.promotion_plan(deployments(spark, canary, primary), stages(spark)).first()
    assert (r.status, r.publish_as, r.last_good_version, r.registry_version) == ("ok", publish, last_good, 3)


def test_promotion_without_canary(spark):
    r = H.promotion_plan(deployments(spark, [], [1]), stages(spark)).first()
    assert r.status == "no_canary" and r.publish_as is None


@pytest.mark.parametrize("primary,recorded,status,target,new", [
    ([1, 3], 1, "ok", 1, 4), ([1, 2, 5], None, "ok", 2, 6), ([1], None, "too_few_versions", None, None),
    ([2, 3], 1, "target_missing", None, None)])
def test_rollback_plan(spark, primary, recorded, status, target, new):
    r = H.rollback_plan(deployments(spark, [], primary, recorded)).first()
    assert (r.status, r.target_version, r.new_version) == (status, target, new)


def ticks(spark, rid, flags, start=W0, step_s=60, promote_ok=True, approved=True):
    rows = [(rid, "m", 1, start + dt.timedelta(seconds=step_s * k), promote_ok, s, approved) for k, s in enumerate(flags)]
    return spark.createDataFrame(rows, "rollout_id string, model string, version int, ts timestamp, "
                                       "promote_ok boolean, stable boolean, approved boolean")


@pytest.mark.parametrize("flags,kw,state,percent", [
    ([True, True, True, True, True], {}, "approved", 100),
    ([True, True, True, True, False], {"approved": False}, "rejected", 100),
    ([True, None, True], {}, "in_progress", 25),
    ([True], {"promote_ok": False}, "blocked", 0),
    ([True, False] + [False] * 31, {}, "timed_out", 10),
])
def test_rollout_outcomes(spark, flags, kw, state, percent):
    r = release_rollout(ticks(spark, "r1", flags, **kw)).first()
    assert (r.state, r.percent) == (state, percent)
    assert (r.decided_ts is None) == (state == "in_progress")


def test_repeated_ticks_change_nothing(spark):
    t = ticks(spark, "r1", [True, False, True, True])
    assert release_rollout(t).collect() == release_rollout(t.unionByName(t)).collect()
