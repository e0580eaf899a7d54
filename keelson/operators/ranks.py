"""Exact running totals and order statistics without putting a whole group in one task.

``Window.partitionBy(g).orderBy(v)`` sends every row of a group to one task, and a
hot group (one model can hold a third of all rows) then runs on one core. Here each
group is cut into narrow value ranges, each range is totalled, the offsets of the
ranges come from that small table, and the ordered window runs within (group, range)
only. A value's range depends on the value alone, so nothing has to be sampled first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.sources.tables import written_once

#: Value ranges between a number and its double. Values that differ by their 1,400th part fall in different ranges.
RANGES_PER_DOUBLING = 1024


def value_range(key: Column) -> Column:
    """The number of the range that ``key`` lies in, which never falls as ``key`` grows.

    NULL sorts first and NaN last, as Spark sorts them; ranges widen with the distance from 0.
    """
    k = key.cast("double")
    infinite = F.lit(float("inf"))
    size = F.floor((F.log2(F.abs(k)) + 1100) * RANGES_PER_DOUBLING)  # positive for every number but 0
    last = F.lit(1 << 40)
    return (F.when(k.isNull() | (k == -infinite), -last).when(F.isnan(k) | (k == infinite), last)
            .when(k == 0, 0).when(k < 0, -size).otherwise(size))


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str],
    with_next: bool = False,
    prefix: str = "cum_",
) -> DataFrame:
    """Inclusive running sums of ``sums`` within each ``by`` group, in ``order``.

    ``order[0]`` must be numeric; it decides the value range. Rows that tie on all of
    ``order`` are summed one after the other, so aggregate ties first when they must
    step together. ``by`` columns must not be NULL. Adds ``cum_<s>`` and the group
    total ``tot_<s>`` for every summed column; with ``with_next``, ``_next`` holds the
    next row's ``order[0]`` in the group (NULL for the last).
    """
    by, key = list(by), order[0]
    ranged = df.withColumn("_range", value_range(F.col(key)))
    totals = ranged.groupBy(*by, "_range").agg(*[F.sum(s).alias(f"_t_{s}") for s in sums], F.min(key).alias("_least"))
    in_group = Window.partitionBy(*by).orderBy("_range")
    before = in_group.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        *by, "_range",
        *[F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0)).alias(f"_o_{s}") for s in sums],
        *[F.sum(f"_t_{s}").over(whole).alias(f"tot_{s}") for s in sums],
        F.lead("_least").over(in_group).alias("_next_least"),
    )
    w = Window.partitionBy(*by, "_range").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.col(c) for c in df.columns]
    cols += [(F.col(f"_o_{s}") + F.sum(s).over(upto)).alias(prefix + s) for s in sums]
    cols += [F.col(f"tot_{s}") for s in sums]
    if with_next:
        cols.append(F.coalesce(F.lead(key).over(w), F.col("_next_least")).alias("_next"))
    return ranged.join(offsets, [*by, "_range"]).select(*cols)


def row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    name: str = "row_num",
) -> DataFrame:
    """0-based position of each row within its ``by`` group, in ``order`` (which must be unique)."""
    one = "_one"
    out = running_totals(df.withColumn(one, F.lit(1)), by, order, [one])
    return out.withColumn(name, (F.col("cum_" + one) - 1).cast("long")).drop(one, "cum_" + one, "tot_" + one)


def quantiles_from_totals(
    rt: DataFrame,
    by: Sequence[str],
    value: str,
    count: str,
    fractions: Sequence[tuple[int, int]],
) -> DataFrame:
    """Interpolated quantiles from running totals of distinct-value counts.

    ``rt`` holds, per (group, distinct value), ``count``, its running total
    ``cum_<count>`` and the group total ``tot_<count>``. For a fraction num/den and n
    values, the position is p = (n - 1) num / den and the quantile
    v[floor p] + (p - floor p)(v[floor p + 1] - v[floor p]) over the sorted values.
    Positions use integer arithmetic, so a quantile that falls on an order statistic
    equals it exactly. Only the rows holding the needed ranks leave their task.
    Returns ``by``, ``_n`` and ``_q`` (array, in ``fractions`` order).
    """
    by = list(by)
    n = F.col("tot_" + count)
    lo_hi = []
    for num, den in fractions:
        lo = F.floor((n - 1) * F.lit(num) / F.lit(den)).cast("long")
        lo_hi += [lo, F.least(lo + 1, n - 1)]
    ranks = F.array_distinct(F.array(*lo_hi))
    cum = F.col("cum_" + count)
    first = cum - F.col(count)
    hits = rt.filter((F.col(count) > 0) & _may_hold_target(first, cum, n, fractions)).select(
        *by, value, n.alias("_n"), F.explode(F.filter(ranks, lambda r: (r >= first) & (r < cum))).alias("_rank")
    )
    per_group = hits.groupBy(*by).agg(
        F.first("_n").alias("_n"), F.map_from_entries(F.collect_list(F.struct("_rank", value))).alias("_at")
    )
    at = F.col("_at")
    qs = []
    for num, den in fractions:
        p_num = (F.col("_n") - 1) * F.lit(num)
        lo = F.floor(p_num / F.lit(den)).cast("long")
        rem = p_num - lo * F.lit(den)
        hi = F.least(lo + 1, F.col("_n") - 1)
        v_lo = F.element_at(at, lo)
        v_hi = F.element_at(at, hi)
        qs.append(F.when(rem == 0, v_lo).otherwise(v_lo + (rem / F.lit(float(den))) * (v_hi - v_lo)))
    return per_group.select(*by, "_n", F.array(*qs).alias("_q"))


def _may_hold_target(first, cum, n, fractions):
    """Cheap test (plain arithmetic) that the ranks [first, cum) can hold a needed rank.

    For den and k, the lower rank floor((n - 1) k / den) lies in [a, b) exactly when
    ceil(a den / (n - 1)) <= k <= ceil(b den / (n - 1)) - 1; the upper rank is one more,
    so it uses [a - 1, b - 1). Rows failing this for every requested k are skipped
    before the per-rank selection.
    """
    m = n - 1

    def ceil_div(x, d):
        return F.floor((x + d - 1) / d)

    conds = []
    for den in sorted({d for _, d in fractions}):
        ks = [k for k, d in fractions if d == den]
        k_lo, k_hi = F.lit(min(ks)), F.lit(max(ks))
        for a, b in ((first, cum), (first - 1, cum - 1)):
            kmin = ceil_div(a * den, m)
            kmax = ceil_div(b * den, m) - 1
            conds.append((F.greatest(kmin, k_lo) <= F.least(kmax, k_hi)))
    return (m <= 0) | F.greatest(*conds) if len(conds) > 1 else (m <= 0) | conds[0]


def exact_quantiles(
    counts: DataFrame,
    by: Sequence[str],
    value: str,
    count: str,
    fractions: Sequence[tuple[int, int]],
) -> DataFrame:
    """Interpolated quantiles (see :func:`quantiles_from_totals`) from one row per
    (group, distinct value) with its count.

    Only value ranges that hold a needed rank are put in order. These few are written down
    first, so that the join picks their values where they are, without a shuffle.
    """
    by = list(by)
    ranged = counts.withColumn("_range", value_range(F.col(value)))
    totals = ranged.groupBy(*by, "_range").agg(F.sum(count).alias("_t"))
    in_group = Window.partitionBy(*by).orderBy("_range")
    before = in_group.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(*by, "_range", "_t", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_o"),
                            F.sum("_t").over(whole).alias("tot_" + count))
    held = written_once(offsets.filter((F.col("_t") > 0) & _may_hold_target(
        F.col("_o"), F.col("_o") + F.col("_t"), F.col("tot_" + count), fractions)).drop("_t"), "ranges-with-ranks")
    upto = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rt = ranged.join(held, [*by, "_range"]).withColumn("cum_" + count, F.col("_o") + F.sum(count).over(upto))
    return quantiles_from_totals(rt, by, value, count, fractions)
