"""Drift statistics between a baseline and one or more batches.

All statistics start from distinct-value counts in long form
``(group..., feature, value, n)``, so the plan does not grow a job per feature and
repeated values are reduced map-side before any shuffle. Order statistics use the
range-bucketed running totals of :mod:`keelson.operators.ranks`.

Definitions:

* cuts: distinct baseline quantiles at k / bins, k = 0..bins, interpolated linearly.
* bins: [cuts[k], cuts[k+1]), the last one closed; values outside the cuts are in no bin.
* PSI: shares over in-range counts (divided by max(total, 1)), floored at 1e-6, not
  renormalised; sum of (a - e) ln(a / e); 0 with fewer than 3 cuts.
* KS: largest absolute difference between the two empirical distribution functions.
* W1: integral of the absolute difference between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.exprs import FEATURES, is_number
from keelson.operators.ranks import exact_quantiles, quantiles_from_totals, running_totals, value_range
from keelson.sources.tables import written_once

KS_THRESHOLD = 0.15
PSI_THRESHOLD = 0.25
SHARE_FLOOR = 1e-6
DEFAULT_CUTOFF = "2026-11-24T00:00:00Z"


def cutoff_ts(cutoff: str):
    """Cutoff literal as an instant; accepts ISO text with a zone suffix."""
    return F.to_timestamp(F.lit(cutoff))


def long_values(rows: DataFrame, ids: Sequence[str], features: Sequence[str] = FEATURES) -> DataFrame:
    """Unpivots ``features`` into ``(ids..., feature, value)``, dropping NULL and NaN values."""
    long = rows.select(*ids, *[F.col(f).cast("double") for f in features]).unpivot(
        list(ids), list(features), "feature", "value"
    )
    return long.filter(is_number("value"))


def value_counts(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct-value counts ``(keys..., value, n)``; partial aggregation folds repeats map-side."""
    return long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))


def is_baseline(ts_col: str, cutoff: str):
    """Baseline rows are those observed before the cutoff; the batch is the rest."""
    return F.col(ts_col) < cutoff_ts(cutoff)


# ----------------------------------------------------------------------------- cuts and bins


def quantile_cuts(base: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Per group, ``n_base`` and the distinct baseline quantile cuts at k / bins, ascending."""
    q = exact_quantiles(base, by, "value", "n", [(k, bins) for k in range(bins + 1)])
    cuts = F.array_distinct(F.col("_q"))
    return q.select(*by, F.col("_n").alias("n_base"), cuts.alias("cuts")).withColumn(
        "n_cuts", F.size("cuts").cast("int")
    )


UNROLLED_CUTS = 10


def _bin_of(value: str = "value", cuts: str = "cuts"):
    """(in_range, bin): bin = the number of inner cuts at or below the value.

    The first ``UNROLLED_CUTS`` are counted by plain comparisons that whole-stage code
    generation compiles, any further ones by a lambda.
    """
    c = F.col(cuts)
    m = F.size(c)
    v = F.col(value)
    in_range = (v >= F.element_at(c, 1)) & (v <= F.element_at(c, -1))
    below = [
        F.when((F.lit(j) <= m - 1) & (F.try_element_at(c, F.lit(j)) <= v), F.lit(1)).otherwise(F.lit(0))
        for j in range(2, UNROLLED_CUTS + 1)
    ]
    further = F.filter(F.slice(c, UNROLLED_CUTS + 1, F.greatest(m - UNROLLED_CUTS - 1, F.lit(0))), lambda cut: cut <= v)
    below.append(F.when(m > UNROLLED_CUTS + 1, F.size(further)).otherwise(F.lit(0)))
    return in_range, sum(below[1:], below[0]).cast("int")


def bin_table(cuts: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per bin of every group with at least 3 cuts: ``bin``, ``lo``, ``hi``."""
    c = cuts.filter(F.col("n_cuts") >= 3)
    return c.select(
        *by, F.posexplode(F.slice("cuts", 1, F.col("n_cuts") - 1)).alias("bin", "lo"), "cuts"
    ).select(*by, F.col("bin").cast("int"), "lo", F.element_at("cuts", F.col("bin") + 2).alias("hi"))


def binned_counts(values: DataFrame, cuts: DataFrame, by: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Counts of ``values`` per (by, keys, bin); out-of-range values get bin NULL.

    ``values`` is a distinct-value count table keyed by ``by + keys``; ``cuts`` has one
    row per ``by`` group and joins as a broadcast when small.
    """
    j = values.join(cuts.select(*by, "cuts", "n_cuts"), list(by))
    in_range, b = _bin_of()
    return j.groupBy(*by, *keys, F.when(in_range & (F.col("n_cuts") >= 3), b).alias("bin"),
                     in_range.alias("in_range")).agg(F.sum("n").alias("n"))


# ----------------------------------------------------------------------------- PSI


def psi_table(
    base: DataFrame,
    batch: DataFrame,
    by: Sequence[str],
    batch_keys: Sequence[str] = (),
    bins: int = 10,
    cuts: DataFrame | None = None,
) -> DataFrame:
    """PSI per (by, batch_keys) group where both sides have values.

    ``base`` is ``(by..., value, n)``; ``batch`` is ``(by..., batch_keys..., value, n)``.
    Returns ``by, batch_keys, n_base, n_batch, n_bins, n_out_of_range, psi``.
    """
    by, bk = list(by), list(batch_keys)
    if cuts is None:
        cuts = quantile_cuts(base, by, bins)
    base_bins = binned_counts(base, cuts, by).filter(F.col("bin").isNotNull()).select(
        *by, "bin", F.col("n").alias("nb")
    )
    return psi_from_batch_bins(base_bins, cuts, binned_counts(batch, cuts, by, bk), by, bk)


def psi_from_batch_bins(base_bins: DataFrame, cuts: DataFrame, batch_binned: DataFrame, by: Sequence[str],
                        batch_keys: Sequence[str] = ()) -> DataFrame:
    """PSI from baseline bin counts ``(by, bin, nb)`` and batch counts
    ``(by, batch_keys, bin, in_range, n)`` (bin NULL when out of range).

    Each side's bins (at most ``bins`` per group) are folded into a small map per
    group, and the PSI terms are summed over the group's bin numbers in one expression,
    so the baseline is joined once per batch group rather than once per bin.
    """
    by, bk = list(by), list(batch_keys)
    base_map = base_bins.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "nb"))).alias("_bm"), F.sum("nb").alias("_tb")
    )
    batch_map = batch_binned.groupBy(*by, *bk).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("bin").isNotNull(), F.struct("bin", "n")))).alias("_am"),
        F.sum("n").alias("n_batch"),
        F.sum(F.when(~F.col("in_range"), F.col("n")).otherwise(0)).alias("n_out_of_range"),
        F.sum(F.when(F.col("bin").isNotNull(), F.col("n")).otherwise(0)).alias("_ta"),
    )
    j = batch_map.join(cuts.select(*by, "n_base", "n_cuts"), by).join(base_map, by, "left")
    tb = F.greatest(F.coalesce(F.col("_tb"), F.lit(0)), F.lit(1)).cast("double")
    ta = F.greatest(F.col("_ta"), F.lit(1)).cast("double")

    def term(acc, k):
        e = F.greatest(F.coalesce(F.element_at(F.col("_bm"), k), F.lit(0)) / tb, F.lit(SHARE_FLOOR))
        a = F.greatest(F.coalesce(F.element_at(F.col("_am"), k), F.lit(0)) / ta, F.lit(SHARE_FLOOR))
        return acc + (a - e) * F.log(a / e)

    bins = F.sequence(F.lit(0), F.greatest(F.col("n_cuts") - 2, F.lit(0)))
    psi = F.aggregate(bins, F.lit(0.0), term)
    return j.select(
        *by,
        *bk,
        F.col("n_base").cast("long"),
        F.col("n_batch").cast("long"),
        (F.col("n_cuts") - 1).cast("int").alias("n_bins"),
        F.col("n_out_of_range").cast("long"),
        F.when(F.col("n_cuts") < 3, F.lit(0.0)).otherwise(psi).alias("psi"),
    )


def bin_column(value: str = "value", cuts: str = "cuts", n_cuts: str = "n_cuts"):
    """(bin, in_range) expressions for a value against its group's cuts."""
    in_range, b = _bin_of(value, cuts)
    return F.when(in_range & (F.col(n_cuts) >= 3), b), in_range


# ----------------------------------------------------------------------------- KS and W1


def ks_table(
    base: DataFrame,
    batch: DataFrame,
    by: Sequence[str],
    batch_keys: Sequence[str] = (),
) -> DataFrame:
    """Two-sample KS distance per (by, batch_keys) group where both sides have values.

    The difference of two step functions peaks at a jump, and between two batch values
    the batch function is flat, so it suffices to look, at every batch value v, at the
    difference at v and just before v. The baseline function at batch values comes from
    one running total over baseline values plus the distinct batch values, so the
    baseline is never copied per batch. Returns ``by, batch_keys, n_base, n_batch, ks``.
    """
    by, bk = list(by), list(batch_keys)
    n_base = base.groupBy(*by).agg(F.sum("n").alias("n_base"))
    n_batch = batch.groupBy(*by, *bk).agg(F.sum("n").alias("n_batch"))
    probe = batch.select(*by, "value").distinct().withColumn("nb", F.lit(0).cast("long"))
    marks = (
        base.select(*by, "value", F.col("n").cast("long").alias("nb"))
        .unionByName(probe)
        .groupBy(*by, "value")
        .agg(F.sum("nb").alias("nb"))
    )
    base_cdf = running_totals(marks, by, ["value"], ["nb"]).select(
        *by, "value", F.col("cum_nb").alias("b_le"), (F.col("cum_nb") - F.col("nb")).alias("b_lt")
    )
    batch_cdf = running_totals(batch, by + bk, ["value"], ["n"])
    j = (
        batch_cdf.join(base_cdf, by + ["value"])
        .join(n_base, by)
        .join(n_batch, by + bk)
    )
    nb, na = F.col("n_base"), F.col("n_batch")
    d_at = F.abs(F.col("b_le") / nb - F.col("cum_n") / na)
    d_before = F.abs(F.col("b_lt") / nb - (F.col("cum_n") - F.col("n")) / na)
    return j.groupBy(*by, *bk).agg(
        F.first("n_base").cast("long").alias("n_base"),
        F.first("n_batch").cast("long").alias("n_batch"),
        F.max(F.greatest(d_at, d_before)).alias("ks"),
    )


def population_std(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Population standard deviation per group from distinct-value counts (two passes)."""
    by = list(by)
    means = values.groupBy(*by).agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("_mean"))
    dev = F.col("n") * (F.col("value") - F.col("_mean")) * (F.col("value") - F.col("_mean"))
    return values.join(means, by).groupBy(*by).agg(F.sqrt(F.sum(dev) / F.sum("n")).alias("std_base"))


# ----------------------------------------------------------------------------- one batch, one pass


def joint_counts(base: DataFrame, batch: DataFrame, by: Sequence[str]) -> DataFrame:
    """Distinct values of both sides with their counts ``nb`` (baseline) and ``na`` (batch)."""
    by = list(by)
    zero = F.lit(0).cast("long")
    return (
        base.select(*by, "value", F.col("n").cast("long").alias("nb"), zero.alias("na"))
        .unionByName(batch.select(*by, "value", zero.alias("nb"), F.col("n").cast("long").alias("na")))
        .groupBy(*by, "value")
        .agg(F.sum("nb").alias("nb"), F.sum("na").alias("na"))
    )


def counted_sides(base: DataFrame, batch: DataFrame, by: Sequence[str]) -> DataFrame:
    """:func:`joint_counts` of two tables ``(by..., value)`` with a row per value, from one
    aggregation, written once for the steps that read them."""
    sides = [side.select(*by, "value", F.lit(is_base).alias("_base")) for side, is_base in ((base, True), (batch, False))]
    return written_once(sides[0].unionByName(sides[1]).groupBy(*by, "value").agg(
        F.count_if(F.col("_base")).alias("nb"), F.count_if(~F.col("_base")).alias("na")), "value-counts")


def joint_cdf(both: DataFrame, by: Sequence[str], with_next: bool = False) -> DataFrame:
    """Both empirical distribution functions at every distinct value, in one ordered pass:
    ``cum_nb``, ``cum_na`` (counts at or below the value) and totals ``tot_nb``, ``tot_na``."""
    return running_totals(both, by, ["value"], ["nb", "na"], with_next=with_next)


def _both_sides(cdf: DataFrame) -> DataFrame:
    return cdf.filter((F.col("tot_nb") > 0) & (F.col("tot_na") > 0))


def ks_from_cdf(cdf: DataFrame, by: Sequence[str]) -> DataFrame:
    """KS distance: the largest gap between the two functions over all jump points."""
    d = F.abs(F.col("cum_nb") / F.col("tot_nb") - F.col("cum_na") / F.col("tot_na"))
    return _both_sides(cdf).groupBy(*by).agg(
        F.first("tot_nb").cast("long").alias("n_base"), F.first("tot_na").cast("long").alias("n_batch"),
        F.max(d).alias("ks"),
    )


def ks_distance(both: DataFrame, by: Sequence[str]) -> DataFrame:
    """:func:`ks_from_cdf` straight from joint counts, which should be a written table.

    The gap at the end of every value range follows from the totals of the ranges. Within a
    range neither function leaves its values at both ends, so only ranges where these leave
    room for a larger gap than any found at an end are put in order.
    """
    by = list(by)
    ranged = both.withColumn("_range", value_range(F.col("value")))
    totals = ranged.groupBy(*by, "_range").agg(F.sum("nb").alias("_nb"), F.sum("na").alias("_na"), F.count("*").alias("_values"))
    group = Window.partitionBy(*by)
    upto = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = totals.select(
        *by, "_range", "_nb", "_na", "_values", F.sum("_nb").over(upto).alias("_cb"), F.sum("_na").over(upto).alias("_ca"),
        F.sum("_nb").over(group).alias("tot_nb"), F.sum("_na").over(group).alias("tot_na"),
        F.max("_range").over(group).alias("_last"),
    )
    b, a = F.col("_cb") / F.col("tot_nb"), F.col("_ca") / F.col("tot_na")
    b_before, a_before = (F.col("_cb") - F.col("_nb")) / F.col("tot_nb"), (F.col("_ca") - F.col("_na")) / F.col("tot_na")
    found = _both_sides(ends).withColumn("_at_ends", F.max(F.abs(b - a)).over(group)).withColumn(
        "_open", (F.col("_values") > 1) & (F.greatest(b - a_before, a - b_before) >= F.col("_at_ends")))
    kept = written_once(found.filter(F.col("_open") | (F.col("_range") == F.col("_last"))), "largest-gaps")

    within = Window.partitionBy(*by, "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = ranged.join(kept.filter("_open").drop("_values", "_last", "_at_ends"), [*by, "_range"]).select(*by, F.abs(
        (F.col("_cb") - F.col("_nb") + F.sum("nb").over(within)) / F.col("tot_nb")
        - (F.col("_ca") - F.col("_na") + F.sum("na").over(within)) / F.col("tot_na")).alias("_gap"))
    inner = inner.groupBy(*by).agg(F.max("_gap").alias("_within"))
    return kept.filter(F.col("_range") == F.col("_last")).join(inner, by, "left").select(
        *by, F.col("tot_nb").cast("long").alias("n_base"), F.col("tot_na").cast("long").alias("n_batch"),
        F.greatest("_at_ends", "_within").alias("ks"))


def w1_from_cdf(cdf: DataFrame, by: Sequence[str]) -> DataFrame:
    """W1: the gap between the functions times the distance to the next distinct value, summed."""
    gap = F.coalesce(F.col("_next") - F.col("value"), F.lit(0.0))
    d = F.abs(F.col("cum_nb") / F.col("tot_nb") - F.col("cum_na") / F.col("tot_na"))
    return _both_sides(cdf).groupBy(*by).agg(
        F.first("tot_nb").cast("long").alias("n_base"), F.first("tot_na").cast("long").alias("n_batch"),
        F.sum(d * gap).alias("w1"),
    )


def cuts_from_cdf(cdf: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Baseline quantile cuts read off the joint running totals (baseline counts only)."""
    q = quantiles_from_totals(cdf, by, "value", "nb", [(k, bins) for k in range(bins + 1)])
    return q.select(*by, F.col("_n").alias("n_base"), F.array_distinct("_q").alias("cuts")).withColumn(
        "n_cuts", F.size("cuts").cast("int")
    )


def joint_bins(both: DataFrame, cuts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Baseline and batch counts per bin; out-of-range values get bin NULL and ``in_range`` false.
    Carries ``n_base`` and ``n_cuts`` of the group."""
    j = both.join(cuts.select(*by, "n_base", "cuts", "n_cuts"), list(by))
    in_range, b = _bin_of()
    return j.groupBy(
        *by, "n_base", "n_cuts", F.when(in_range & (F.col("n_cuts") >= 3), b).alias("bin"), in_range.alias("in_range")
    ).agg(F.sum("nb").alias("nb"), F.sum("na").alias("na"))


def psi_from_bins(binned: DataFrame, cuts: DataFrame | None, by: Sequence[str]) -> DataFrame:
    """PSI per group with values on both sides, from :func:`joint_bins`.

    A bin empty on both sides adds (1e-6 - 1e-6) ln 1 = 0, so only bins holding values
    matter; a group has at most ``bins`` of them plus its out-of-range counts, which are
    folded in one small aggregate per group.
    """
    by = list(by)
    per = binned.groupBy(*by).agg(
        F.first("n_base").alias("n_base"), F.first("n_cuts").alias("n_cuts"),
        F.sum("nb").alias("_nb"), F.sum("na").alias("n_batch"),
        F.sum(F.when(~F.col("in_range"), F.col("na")).otherwise(0)).alias("n_out_of_range"),
        F.sum(F.when(F.col("bin").isNotNull(), F.col("nb")).otherwise(0)).alias("_tb"),
        F.sum(F.when(F.col("bin").isNotNull(), F.col("na")).otherwise(0)).alias("_ta"),
        F.array_sort(F.collect_list(F.when(F.col("bin").isNotNull(), F.struct("bin", "nb", "na")))).alias("_bins"),
    ).filter((F.col("_nb") > 0) & (F.col("n_batch") > 0))
    tb = F.greatest(F.col("_tb"), F.lit(1)).cast("double")
    ta = F.greatest(F.col("_ta"), F.lit(1)).cast("double")

    def term(acc, x):
        e = F.greatest(x["nb"] / tb, F.lit(SHARE_FLOOR))
        a = F.greatest(x["na"] / ta, F.lit(SHARE_FLOOR))
        return acc + (a - e) * F.log(a / e)

    psi = F.aggregate("_bins", F.lit(0.0), term)
    return per.select(
        *by, F.col("n_base").cast("long"), F.col("n_batch").cast("long"),
        (F.col("n_cuts") - 1).cast("int").alias("n_bins"), F.col("n_out_of_range").cast("long"),
        F.when(F.col("n_cuts") < 3, F.lit(0.0)).otherwise(psi).alias("psi"),
    )


def single_batch_drift(base: DataFrame, batch: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """KS and PSI per group for one batch, from the joint counts of both sides."""
    return single_batch_drift_joint(written_once(joint_counts(base, batch, by), "value-counts"), by, bins)


def single_batch_drift_joint(both: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """:func:`single_batch_drift` from joint counts ``(by..., value, nb, na)``, which should be a written table."""
    base = both.filter("nb > 0").select(*by, "value", F.col("nb").alias("n"))
    cuts = written_once(quantile_cuts(base, by, bins), "cuts")
    psi = psi_from_bins(joint_bins(both, cuts, by), cuts, by).drop("n_base", "n_batch")
    return ks_distance(both, by).join(psi, list(by))


# ----------------------------------------------------------------------------- decision


def drift_decision(per_feature: DataFrame, by: Sequence[str], ks_threshold=KS_THRESHOLD, psi_threshold=PSI_THRESHOLD) -> DataFrame:
    """Means over features and the drift flag: KS mean >= 0.15 or PSI mean >= 0.25."""
    return (
        per_feature.groupBy(*by)
        .agg(F.avg("ks").alias("ks_mean"), F.avg("psi").alias("psi_mean"))
        .withColumn(
            "drift_detected",
            (F.col("ks_mean") >= F.lit(ks_threshold)) | (F.col("psi_mean") >= F.lit(psi_threshold)),
        )
    )
