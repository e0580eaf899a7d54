"""Preparing labelled rows for training: validation, splitting and standardisation.

The split is decided by a seeded hash of the row key, ranked within each model by
the exact distributed ranking of :mod:`keelson.operators.ranks`, so the split sizes
are exact and the assignment does not depend on partitioning, file order or reruns.
The scaler uses the population deviation (divide by n); NaN and NULL are ignored
when fitting and kept when transforming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.exprs import FEATURES, clean_number, key_hash
from keelson.operators.ranks import row_numbers

SPLITS = ("train", "val", "test")


def validate_rows(labelled: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per row_id with its copy count, number of missing features and a status."""
    cols = [c for c in labelled.columns if c != "row_id"]
    agg = labelled.groupBy("row_id").agg(
        *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).cast("int").alias("copies")
    )
    missing = sum((F.col(f).isNull() | F.isnan(f)).cast("int") for f in features)
    status = (
        F.when(F.col("target").isNull(), F.lit("null_target"))
        .when(~F.col("target").isin(0, 1), F.lit("bad_target"))
        .when(F.col("n_missing") > 0, F.lit("missing_feature"))
        .otherwise(F.lit("ok"))
    )
    return agg.withColumn("n_missing", missing.cast("int")).withColumn("status", status)


def usable_rows(labelled: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Distinct rows with a 0/1 target and no NULL or NaN feature: what training uses."""
    v = validate_rows(labelled, features)
    return v.filter(F.col("status") == "ok").drop("status", "n_missing", "copies")


def split_sizes(n):
    """(train, val, test) sizes for n rows: holdout = ceil(n / 5), test = ceil(3/4 holdout)."""
    holdout = (n + 4) // 5
    test = (3 * holdout + 3) // 4
    return n - holdout, holdout - test, test


def assign_splits(rows: DataFrame, seed: int = 42, by: str = "model", key: str = "row_id") -> DataFrame:
    """Adds ``split``: exact train / val / test sizes per ``by`` group, chosen by seeded key hash."""
    h = rows.withColumn("_h", key_hash(F.concat(F.lit(f"{seed}:split:"), F.col(key).cast("string"))))
    ranked = row_numbers(h, [by], ["_h", key], name="_rank")
    n = rows.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    holdout = F.floor((F.col("_n") + 4) / 5)
    test = F.floor((holdout * 3 + 3) / 4)
    split = F.when(F.col("_rank") < test, F.lit("test")).when(F.col("_rank") < holdout, F.lit("val")).otherwise(
        F.lit("train")
    )
    return ranked.join(n, by).withColumn("split", split).drop("_h", "_rank", "_n")


def fit_scaler(rows: DataFrame, by: Sequence[str] = ("model",), features: Sequence[str] = FEATURES) -> DataFrame:
    """Per group and feature: position, n, mean and population deviation (1 when 0 or undefined).

    One wide aggregate over all features, unpivoted afterwards, so the data is read once.
    """
    by = list(by)
    aggs = []
    for f in features:
        x = clean_number(F.col(f).cast("double"))
        aggs += [F.count(x).alias(f"{f}__n"), F.avg(x).alias(f"{f}__mean"), F.stddev_pop(x).alias(f"{f}__sd")]
    wide = rows.groupBy(*by).agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"), F.col(f"{f}__n").alias("n"),
                 F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__sd").alias("sd"))
        for i, f in enumerate(features)
    ])).alias("_s")
    long = wide.select(*by, stack).select(*by, "_s.*")
    scale = F.when(F.col("sd").isNull() | (F.col("sd") == 0) | F.isnan("sd"), F.lit(1.0)).otherwise(F.col("sd"))
    return long.select(*by, "feature", F.col("position").cast("int"), F.col("n").cast("long"), "mean", scale.alias("scale"))


def scaler_arrays(scaler: DataFrame, by: Sequence[str]) -> DataFrame:
    """Scaler rows folded into ``means`` and ``scales`` arrays in position order, one row per group."""
    by = list(by)
    agg = scaler.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("position", "mean", "scale"))).alias("_p"))
    return agg.select(*by, F.col("_p.mean").alias("means"), F.col("_p.scale").alias("scales"))


def standardise(rows: DataFrame, arrays: DataFrame, by: Sequence[str], features: Sequence[str] = FEATURES) -> DataFrame:
    """``(x - mean) / scale`` per feature using the group's arrays; NULL and NaN pass through."""
    by = list(by)
    j = rows.join(arrays, by)
    out = []
    for c in rows.columns:
        if c in features:
            i = features.index(c)
            x = F.col(c).cast("double")
            out.append(((x - F.col("means")[i]) / F.col("scales")[i]).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def assemble_features(rows: DataFrame, features: Sequence[str] = FEATURES, label: str = "target") -> DataFrame:
    """Ordered float32 feature vector ``x`` and int label ``y``, the model's input matrix."""
    return rows.select(
        *[c for c in rows.columns if c not in features and c != label],
        F.array(*[F.col(f) for f in features]).cast("array<float>").alias("x"),
        F.col(label).cast("int").alias("y"),
    )
