"""A per-column drift report: a statistical test chosen per column by sample size and
cardinality, its score, the drift flag and the share of drifted columns.

Test choice, by baseline size and the number of distinct baseline values:

==================  ==========================================  =======================
baseline rows       more than 5 distinct values                 5 or fewer
==================  ==========================================  =======================
over 1,000          Wasserstein-1 / max(baseline std, 0.001);   Jensen-Shannon distance;
                    drift when >= 0.1                           drift when >= 0.1
up to 1,000         KS test p-value; drift when < 0.05          chi-square p-value (a
                                                                two-proportion z-test when
                                                                binary); drift when < 0.05
==================  ==========================================  =======================

A model's data set drifts when at least half of its columns do. Without SciPy the
p-values use asymptotic formulas evaluated on the aggregated counts (the Kolmogorov
series for KS, closed forms or the Wilson-Hilferty approximation for chi-square).
Everything is computed from distinct-value counts in one ordered pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators import drift as D

LARGE_BASELINE = 1000
MAX_CATEGORIES = 5
SCORE_THRESHOLD = 0.1
P_THRESHOLD = 0.05


def _erf(x: Column) -> Column:
    """Abramowitz-Stegun 7.1.26 (absolute error below 1.5e-7)."""
    a = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * a)
    poly = t * (F.lit(0.254829592) + t * (F.lit(-0.284496736) + t * (F.lit(1.421413741) + t * (
        F.lit(-1.453152027) + t * F.lit(1.061405429)))))
    y = F.lit(1.0) - poly * F.exp(-a * a)
    return F.when(x >= 0, y).otherwise(-y)


def normal_sf(z: Column) -> Column:
    """P(Z > z) for a standard normal Z."""
    return F.lit(0.5) * (F.lit(1.0) - _erf(z / F.lit(math.sqrt(2.0))))


def chi2_sf(x: Column, df: Column) -> Column:
    """Survival function of chi-square: closed forms for 1 to 4 degrees of freedom,
    Wilson-Hilferty otherwise."""
    half = x / F.lit(2.0)
    erfc = F.lit(1.0) - _erf(F.sqrt(half))
    k = df.cast("double")
    wh = normal_sf((F.pow(x / k, F.lit(1.0 / 3)) - (F.lit(1.0) - F.lit(2.0) / (F.lit(9.0) * k)))
                   / F.sqrt(F.lit(2.0) / (F.lit(9.0) * k)))
    return (
        F.when(F.isnan(x) | (x == F.lit(float("inf"))), F.lit(0.0))
        .when(df <= 0, F.lit(1.0))
        .when(df == 1, erfc)
        .when(df == 2, F.exp(-half))
        .when(df == 3, erfc + F.sqrt(F.lit(2.0) * x / F.lit(math.pi)) * F.exp(-half))
        .when(df == 4, F.exp(-half) * (F.lit(1.0) + half))
        .otherwise(wh)
    )


def ks_pvalue(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sample KS p-value: Q(sqrt(nm / (n + m)) d), Q the Kolmogorov series."""
    lam = F.sqrt(n * m / (n + m)) * d
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    return F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))


def drift_report(base: DataFrame | None, batch: DataFrame | None, by: Sequence[str],
                 both: DataFrame | None = None) -> DataFrame:
    """One row per (by, feature): test, score, threshold, drifted; plus the group's share
    of drifted columns and its data-set flag. ``base`` and ``batch`` are distinct-value
    counts ``(by..., feature, value, n)``; or pass their joint counts as ``both``
    ``(by..., feature, value, nb, na)``."""
    g = list(by) + ["feature"]
    if both is None:
        both = D.joint_counts(base, batch, g)
    else:
        base = both.filter(F.col("nb") > 0).select(*g, "value", F.col("nb").alias("n"))
    cdf = D.joint_cdf(both, g, with_next=True)
    nb, na = F.col("tot_nb"), F.col("tot_na")
    fb, fa = F.col("nb") / nb, F.col("na") / na
    mid = (fb + fa) / 2
    kl = lambda p: F.when(p > 0, p * F.log(p / mid)).otherwise(F.lit(0.0))
    exp_ = fb * na
    chi_term = F.when(exp_ > 0, (F.col("na") - exp_) * (F.col("na") - exp_) / exp_).when(F.col("na") > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))
    d = F.abs(F.col("cum_nb") / nb - F.col("cum_na") / na)
    gap = F.coalesce(F.col("_next") - F.col("value"), F.lit(0.0))
    stats = D._both_sides(cdf).groupBy(*g).agg(
        F.first("tot_nb").cast("long").alias("n_base"), F.first("tot_na").cast("long").alias("n_batch"),
        F.count_if(F.col("nb") > 0).alias("n_distinct"),
        F.max(d).alias("_ks"), F.sum(d * gap).alias("_w1"),
        F.sqrt(F.greatest(F.sum(F.lit(0.5) * (kl(fb) + kl(fa))), F.lit(0.0))).alias("_js"),
        F.sum(chi_term).alias("_chi"), F.count(F.lit(1)).alias("_k"),
        F.max_by(F.col("nb"), F.col("value")).alias("_nb_last"), F.max_by(F.col("na"), F.col("value")).alias("_na_last"),
    )
    std = D.population_std(base, g)
    s = stats.join(std, g)
    n_base = F.col("n_base").cast("double")
    n_batch = F.col("n_batch").cast("double")
    p1 = F.col("_nb_last") / n_base
    p2 = F.col("_na_last") / n_batch
    pooled = (F.col("_nb_last") + F.col("_na_last")) / (n_base + n_batch)
    z = (p1 - p2) / F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / n_base + F.lit(1.0) / n_batch))
    z_p = F.when(pooled.between(1e-12, 1 - 1e-12), F.lit(2.0) * normal_sf(F.abs(z))).otherwise(F.lit(1.0))
    large = F.col("n_base") > LARGE_BASELINE
    numeric = F.col("n_distinct") > MAX_CATEGORIES
    binary = F.col("n_distinct") == 2
    test = (
        F.when(large & numeric, F.lit("wasserstein")).when(large, F.lit("jensenshannon"))
        .when(numeric, F.lit("ks")).when(binary, F.lit("z")).otherwise(F.lit("chisquare"))
    )
    score = (
        F.when(test == "wasserstein", F.col("_w1") / F.greatest(F.col("std_base"), F.lit(0.001)))
        .when(test == "jensenshannon", F.col("_js"))
        .when(test == "ks", ks_pvalue(F.col("_ks"), n_base, n_batch))
        .when(test == "z", z_p)
        .otherwise(chi2_sf(F.col("_chi"), F.col("_k") - 1))
    )
    by_score = test.isin("wasserstein", "jensenshannon")
    threshold = F.when(by_score, F.lit(SCORE_THRESHOLD)).otherwise(F.lit(P_THRESHOLD))
    drifted = F.when(by_score, score >= threshold).otherwise(score < threshold)
    per = s.select(*g, "n_base", "n_batch", F.col("n_distinct").cast("long"), test.alias("test"),
                   score.alias("score"), threshold.alias("threshold"), drifted.alias("drifted"))
    share = per.groupBy(*by).agg(F.avg(F.col("drifted").cast("double")).alias("share_drifted"))
    return per.join(share, list(by)).withColumn("dataset_drift", F.col("share_drifted") >= F.lit(0.5))
