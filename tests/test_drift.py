"""Drift statistics: known small cases, laws, and agreement with a brute-force NumPy version."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.operators import drift as D
from keelson.operators.report import drift_report
from keelson.plans import drift as DP

G = ["model", "feature"]
R = list(range(100))

CASES = {
    "identical": (R, R, 0.0, 0.0),
    "shifted": (R, [r + 20 for r in R], 2.347191, 0.2),
    "disjoint": (R, [r + 1000 for r in R], 11.512810, 1.0),
    "half_out_of_range": (R, R + [r + 1000 for r in R], 0.0, 0.5),
    "constant": ([1] * 100, [2] * 100, 0.0, 1.0),
    "binary": ([0] * 73 + [1] * 27, [0] * 27 + [1] * 73, 0.0, 0.46),
    "ties": ([0] * 50 + [1] * 30 + [2] * 20, [0] * 20 + [1] * 30 + [2] * 50, 0.549774, 0.3),
}


def counts(spark, vals, key="m", feature="x"):
    df = spark.createDataFrame([(key, feature, float(v)) for v in vals], "model string, feature string, value double")
    return D.value_counts(df, G)


def np_cuts(x, bins=10):
    x = np.sort(np.asarray(x, dtype=float))
    n = len(x)
    out = []
    for k in range(bins + 1):
        num = (n - 1) * k
        lo, rem = divmod(num, bins)
        hi = min(lo + 1, n - 1)
        out.append(x[lo] if rem == 0 else x[lo] + rem / bins * (x[hi] - x[lo]))
    return list(dict.fromkeys(out))


def np_psi(e, a, bins=10):
    cuts = np_cuts(e, bins)
    if len(cuts) < 3:
        return 0.0
    def hist(v):
        v = np.asarray(v, dtype=float)
        inside = v[(v >= cuts[0]) & (v <= cuts[-1])]
        idx = np.searchsorted(np.asarray(cuts[1:-1]), inside, side="right")
        return np.bincount(idx, minlength=len(cuts) - 1)
    he, ha = hist(e), hist(a)
    pe = np.maximum(he / max(he.sum(), 1), 1e-6)
    pa = np.maximum(ha / max(ha.sum(), 1), 1e-6)
    return float(np.sum((pa - pe) * np.log(pa / pe)))


def np_ks(e, a):
    e, a = np.sort(e), np.sort(a)
    grid = np.union1d(e, a)
    fe = np.searchsorted(e, grid, side="right") / len(e)
    fa = np.searchsorted(a, grid, side="right") / len(a)
    return float(np.max(np.abs(fe - fa)))


@pytest.mark.parametrize("name", list(CASES))
def test_known_cases(spark, name):
    base_v, batch_v, psi, ks = CASES[name]
    base, batch = counts(spark, base_v), counts(spark, batch_v)
    single = D.single_batch_drift(base, batch, G).first()
    general_ks = D.ks_table(base, batch, G).first()
    general_psi = D.psi_table(base, batch, G).first()
    assert single.psi == pytest.approx(psi, abs=1e-6)
    assert general_psi.psi == pytest.approx(psi, abs=1e-6)
    assert single.ks == pytest.approx(ks, abs=1e-9)
    assert general_ks.ks == pytest.approx(ks, abs=1e-9)


def test_cuts_example(spark):
    cuts = D.quantile_cuts(counts(spark, R), G).first().cuts
    assert cuts == pytest.approx([9.9 * k for k in range(11)])


def test_wasserstein_shift_law(spark):
    base = counts(spark, R)
    batch = counts(spark, [r + 2.5 for r in R])
    w = D.w1_from_cdf(D.joint_cdf(D.joint_counts(base, batch, G), G, with_next=True), G).first()
    assert w.w1 == pytest.approx(2.5)


def test_random_samples_match_numpy(spark):
    rng = np.random.default_rng(7)
    e = np.round(rng.normal(0, 1, 800), 2)
    a = np.round(rng.normal(0.3, 1.2, 600), 2)
    base, batch = counts(spark, e), counts(spark, a)
    row = D.single_batch_drift(base, batch, G).first()
    assert row.ks == pytest.approx(np_ks(e, a), abs=1e-12)
    assert row.psi == pytest.approx(np_psi(e, a), abs=1e-9)
    cuts = D.quantile_cuts(base, G).first().cuts
    assert cuts == pytest.approx(np_cuts(e))


def test_ks_symmetric_and_bounded(spark):
    rng = np.random.default_rng(3)
    e, a = rng.integers(0, 30, 300), rng.integers(5, 40, 200)
    ab = D.ks_table(counts(spark, e), counts(spark, a), G).first().ks
    ba = D.ks_table(counts(spark, a), counts(spark, e), G).first().ks
    assert ab == pytest.approx(ba)
    assert 0 <= ab <= 1


def test_many_batches_match_single(spark):
    rng = np.random.default_rng(11)
    e = rng.integers(0, 50, 400)
    days = {d: rng.integers(d, 50 + 3 * d, 150) for d in range(4)}
    base = counts(spark, e)
    rows = [("m", "x", d, float(v)) for d, vs in days.items() for v in vs]
    batch = D.value_counts(spark.createDataFrame(rows, "model string, feature string, day int, value double"),
                           ["model", "day", "feature"])
    ks = {r.day: r.ks for r in D.ks_table(base, batch, G, ["day"]).collect()}
    psi = {r.day: r.psi for r in D.psi_table(base, batch, G, ["day"]).collect()}
    for d, vs in days.items():
        assert ks[d] == pytest.approx(np_ks(e, vs), abs=1e-12)
        assert psi[d] == pytest.approx(np_psi(e, vs), abs=1e-9)


def test_self_drift_is_zero(spark, small):
    labelled = spark.read.parquet(f"{small}/labelled_rows.parquet")
    rows = DP.distinct_rows(labelled)
    base = D.value_counts(D.long_values(rows, ["model"]), G)
    per = D.single_batch_drift(base, base, G)
    assert per.agg(F.max("ks"), F.max(F.abs("psi"))).first() == (0.0, 0.0)


def test_simulated_shift_fires(spark, small):
    out = DP.simulated_drift_check(spark.read.parquet(f"{small}/labelled_rows.parquet")).collect()
    assert out and all(r.drift_detected for r in out)
    assert all(r.n_base == r.n_batch for r in out)


def test_drift_check_ignores_repeated_rows(spark, small):
    labelled = spark.read.parquet(f"{small}/labelled_rows.parquet")
    once = DP.drift_check(labelled).orderBy("model").collect()
    twice = DP.drift_check(labelled.unionByName(labelled)).orderBy("model").collect()
    assert once == twice


def test_result_does_not_depend_on_partitioning(spark, small):
    labelled = spark.read.parquet(f"{small}/labelled_rows.parquet")
    a = DP.psi_by_feature(labelled).orderBy(*G).collect()
    b = DP.psi_by_feature(labelled.repartition(7, "row_id")).orderBy(*G).collect()
    assert a == b


def test_drift_report_tests_and_flags(spark):
    rng = np.random.default_rng(5)
    rows = []
    for v in rng.normal(0, 1, 1500):
        rows.append(("m", "wide", "base", float(v)))
    for v in rng.normal(2, 1, 500):
        rows.append(("m", "wide", "batch", float(v)))
    for v in rng.integers(0, 3, 1500):
        rows.append(("m", "cat", "base", float(v)))
    for v in rng.integers(0, 3, 500):
        rows.append(("m", "cat", "batch", float(v)))
    df = spark.createDataFrame(rows, "model string, feature string, side string, value double")
    base = D.value_counts(df.filter("side = 'base'").drop("side"), G)
    batch = D.value_counts(df.filter("side = 'batch'").drop("side"), G)
    out = {r.feature: r for r in drift_report(base, batch, ["model"]).collect()}
    assert out["wide"].test == "wasserstein" and out["wide"].drifted
    assert out["cat"].test == "jensenshannon" and not out["cat"].drifted
    assert out["wide"].share_drifted == pytest.approx(0.5)


def test_approx_profile_within_stated_error(spark, small):
    from keelson.operators.profile import approx_column_profile, column_profile

    rows = DP.distinct_rows(spark.read.parquet(f"{small}/labelled_rows.parquet"))
    exact = {(r.model, r.feature): r for r in column_profile(rows).collect()}
    pdf = rows.toPandas()
    for r in approx_column_profile(rows).collect():
        e = exact[(r.model, r.feature)]
        assert (r.n_rows, r.n_null, r.n_nan, r.min, r.max) == (e.n_rows, e.n_null, e.n_nan, e.min, e.max)
        assert abs(r.n_distinct - e.n_distinct) <= 0.05 * e.n_distinct
        vals = pdf[pdf.model == r.model][r.feature].dropna().to_numpy()
        n = len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert (vals < v).sum() <= (q + 0.01) * n and (vals <= v).sum() >= (q - 0.01) * n


@pytest.mark.parametrize("bins", [5, 10, 20, 50])
def test_bin_counts_equal_numpy_at_any_number_of_bins(spark, bins):
    values = np.random.default_rng(bins).normal(size=1000)
    table = D.value_counts(spark.createDataFrame([("f", float(v)) for v in values], "feature string, value double"), ["feature"])
    counted = D.binned_counts(table, D.quantile_cuts(table, ["feature"], bins), ["feature"]).filter("bin IS NOT NULL")
    edges = np.quantile(values, np.linspace(0, 1, bins + 1))
    assert [r["n"] for r in counted.orderBy("bin").collect()] == np.histogram(values, edges)[0].tolist()


def test_frequent_values_equal_a_plain_count(spark):
    """A hot value, ties, both zeros, and values that don't count."""
    from collections import Counter

    from keelson.operators.profile import frequent_values

    values = [7.0] * 500 + [float(i % 13) for i in range(60)] + [0.0, -0.0, -0.0, float("nan"), None] + [i / 7 for i in range(40)]
    rows = spark.createDataFrame([("m", v, None) for v in values] + [("empty", None, None)], "model string, f0 double, f1 double")
    found = frequent_values(rows.repartition(5), features=["f0", "f1"]).orderBy("rank").collect()
    kept = [v for v in values if v is not None and v == v]
    expected = sorted(Counter(kept).items(), key=lambda x: (-x[1], x[0]))[:10]
    assert [(r["model"], r["feature"], r["rank"], r["value"], r["n"], r["share"]) for r in found] == [
        ("m", "f0", i + 1, v, n, n / len(kept)) for i, (v, n) in enumerate(expected)]


def test_largest_gap_between_and_within_value_ranges(spark):
    """Equals the gap over all values, also where both samples crowd within one value range."""
    rng = np.random.default_rng(3)
    samples = {
        "wide": (rng.normal(0, 50, 400).round(1), rng.normal(9, 40, 300).round(1)),
        "narrow": (1000 + rng.random(300).round(3) / 4, 1000.1 + rng.random(200).round(3) / 4),
        "apart": (np.array([-1.0, -2.0]), np.array([5.0])),
    }
    rows = [(g, float(v), int(side == 0), int(side == 1)) for g, pair in samples.items() for side in (0, 1) for v in pair[side]]
    both = spark.createDataFrame([*rows, ("one side", 1.0, 1, 0)], "g string, value double, nb long, na long").groupBy(
        "g", "value").agg(F.sum("nb").alias("nb"), F.sum("na").alias("na"))
    found = {r["g"]: (r["n_base"], r["n_batch"], r["ks"]) for r in D.ks_distance(both, ["g"]).collect()}
    assert found.keys() == samples.keys()
    for g, (base, batch) in samples.items():
        at = np.concatenate([base, batch])[:, None]
        gap = np.abs((base <= at).mean(1) - (batch <= at).mean(1)).max()
        assert found[g] == (len(base), len(batch), pytest.approx(gap, abs=1e-12))


def test_requests_and_features_are_read_once(spark, small):
    """What is left to compute works on written counts, not on the request log or the unpivoted rows again."""
    from keelson.plans import drift, scoring

    for run in (scoring.run_serving_skew, scoring.run_prediction_drift):
        assert not [f for f in run(spark, small).inputFiles() if "served_requests" in f]
    assert "Expand" not in drift.run_simulated_drift_check(spark, small)._jdf.queryExecution().optimizedPlan().toString()
