"""Column profiles of labelled rows per model and feature.

Counts, extremes and moments come from one wide aggregate over all features
(one pass over the data). The exact profile takes quartiles and distinct counts from
distinct-value counts with the range-bucketed ranking; the approximate profile uses
mergeable sketches (``percentile_approx``, ``approx_count_distinct``) whose memory
does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.exprs import FEATURES, clean_number
from keelson.operators.drift import long_values, value_counts
from keelson.operators.ranks import exact_quantiles
from keelson.sources.tables import written_once

QUARTILES = [(1, 4), (2, 4), (3, 4)]


def _moments(rows: DataFrame, by: Sequence[str], features: Sequence[str], extra=None, extra_names=()) -> DataFrame:
    """Per group and feature: row, NULL and NaN counts, min, max, mean and sample deviation;
    ``extra(feature, clean column)`` adds aggregates named ``<feature>__<name>``."""
    by = list(by)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in features:
        x = F.col(f).cast("double")
        c = clean_number(x)
        aggs += [
            F.count_if(x.isNull()).alias(f"{f}__null"), F.count_if(F.isnan(x)).alias(f"{f}__nan"),
            F.min(c).alias(f"{f}__min"), F.max(c).alias(f"{f}__max"), F.avg(c).alias(f"{f}__mean"),
            F.stddev_samp(c).alias(f"{f}__sd"),
        ]
        if extra:
            aggs += extra(f, c)
    wide = rows.groupBy(*by).agg(*aggs)
    names = ["null", "nan", "min", "max", "mean", "sd", *extra_names]
    stack = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), *[F.col(f"{f}__{k}").alias(k) for k in names]) for f in features
    ])).alias("_s")
    return wide.select(*by, "n_rows", stack).select(*by, "n_rows", "_s.*")


def column_profile(rows: DataFrame, by: Sequence[str] = ("model",), features: Sequence[str] = FEATURES) -> DataFrame:
    """Exact profile; ``rows`` holds one row per record (already de-duplicated)."""
    by = list(by)
    m = _moments(rows, by, features)
    counts = written_once(value_counts(long_values(rows, by, features), by + ["feature"]), "value-counts")
    q = exact_quantiles(counts, by + ["feature"], "value", "n", QUARTILES)
    distinct = counts.groupBy(*by, "feature").agg(F.count(F.lit(1)).alias("n_distinct"))
    return _finish(m.join(q, by + ["feature"], "left").join(distinct, by + ["feature"], "left"), by, "_q")


def frequent_values(rows: DataFrame, by: Sequence[str] = ("model",), features: Sequence[str] = FEATURES, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of every group and feature, with their exact counts.

    ``rows`` holds one row per record. NULL and NaN don't count, 0 and -0 are equal, and of equally
    frequent values the smaller comes first. ``share`` is of all rows with a value. Repeats are
    folded before the shuffle, and each task passes on only the ``k`` leading values of a
    group, so a group of any size is ranked from a few rows per task.
    """
    by = list(by)
    counts = value_counts(long_values(rows, by, features), [*by, "feature"])
    leading = Window.partitionBy(*by, "feature").orderBy(F.col("n").desc(), F.col("value").asc())
    top = counts.withColumn("rank", F.row_number().over(leading)).filter(F.col("rank") <= k)
    present = rows.groupBy(*by).agg(*[F.count(clean_number(F.col(f).cast("double"))).alias(f) for f in features])
    totals = present.unpivot(by, list(features), "feature", "total")
    return top.join(totals, [*by, "feature"]).select(
        *by, "feature", F.col("rank").cast("int"), (F.col("value") + 0.0).alias("value"), F.col("n").cast("long"),
        (F.col("n") / F.col("total")).alias("share"))


def approx_column_profile(rows: DataFrame, by: Sequence[str] = ("model",), features: Sequence[str] = FEATURES,
                          accuracy: int = 10_000, rsd: float = 0.01) -> DataFrame:
    """Profile with sketch quartiles (rank error about 1 / accuracy) and distinct counts (relative error ``rsd``)."""
    by = list(by)

    def extra(f, c):
        return [F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"{f}__q"),
                F.approx_count_distinct(c, rsd).alias(f"{f}__nd")]

    m = _moments(rows, by, features, extra, ("q", "nd"))
    return _finish(m.withColumnRenamed("nd", "n_distinct"), by, "q")


def _finish(df: DataFrame, by, qcol: str) -> DataFrame:
    n = F.col("n_rows") - F.col("null") - F.col("nan")
    empty = n == 0
    return df.select(
        *by, "feature", F.col("n_rows").cast("long"), F.col("null").cast("long").alias("n_null"),
        F.col("nan").cast("long").alias("n_nan"),
        F.when(~empty, F.col("min")).alias("min"), F.when(~empty, F.col("max")).alias("max"),
        F.when(~empty, F.col("mean")).alias("mean"), F.when(n >= 2, F.col("sd")).alias("stddev"),
        *[F.when(~empty, F.col(qcol)[i]).alias(name) for i, name in enumerate(["p25", "p50", "p75"])],
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
    )
