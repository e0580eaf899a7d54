"""A seeded, distributed generator of labelled tables.

Rows of each class sit in two Gaussian clusters placed on vertices of a hypercube
over the informative inputs (class separation 1.5); redundant inputs are fixed
linear combinations of informative ones; the rest is noise; 1% of labels are
reassigned at random. Every value is a function of (seed, model, row number) through
``xxhash64``, so the table is the same under any partitioning, and rows are made by
``spark.range`` on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

N_INFORMATIVE, N_REDUNDANT, N_NOISE = 10, 2, 8
CLASS_SEP = 1.5
FLIP = 0.01
SPAN_START = "2026-11-01T00:00:00Z"
SPAN_SECONDS = 30 * 86400


def _uniform(*parts) -> F.Column:
    """A uniform number in (0, 1) from hashing ``parts``."""
    h = F.xxhash64(*parts)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def _normal(*parts) -> F.Column:
    u1 = _uniform(*parts, F.lit("a"))
    u2 = _uniform(*parts, F.lit("b"))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def synthesize(spark: SparkSession, sizes: DataFrame, seed: int = 42) -> DataFrame:
    """Labelled rows for every (model, n) in ``sizes``: row_id, model, observed_ts, f0..f19, target."""
    offsets = sizes.selectExpr("model", "n", "sum(n) over (order by model rows between unbounded preceding and 1 preceding) as start") \
        .fillna(0, ["start"])
    total = offsets.agg(F.sum("n")).first()[0] or 0
    ids = spark.range(int(total))
    rows = ids.join(F.broadcast(offsets), (ids["id"] >= offsets["start"]) & (ids["id"] < offsets["start"] + offsets["n"]))
    s = F.lit(seed)
    m = F.col("model")
    i = F.col("id")
    label = (F.xxhash64(s, m, i, F.lit("class")) % 2 == 0).cast("int")
    cluster = (F.xxhash64(s, m, i, F.lit("cluster")) % 2 == 0).cast("int")
    cols = []
    for j in range(N_INFORMATIVE):
        sign = F.when(F.xxhash64(s, m, label, cluster, F.lit(j)) % 2 == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        cols.append(sign * F.lit(CLASS_SEP) + _normal(s, m, i, F.lit(j)))
    for r in range(N_REDUNDANT):
        w = [F.lit(2.0) * _uniform(s, m, F.lit(f"w{r}:{k}")) - F.lit(1.0) for k in range(N_INFORMATIVE)]
        cols.append(sum((w[k] * cols[k] for k in range(N_INFORMATIVE)), F.lit(0.0)))
    for q in range(N_NOISE):
        cols.append(_normal(s, m, i, F.lit(f"noise{q}")))
    flip = _uniform(s, m, i, F.lit("flip")) < F.lit(FLIP)
    target = F.when(flip, (F.xxhash64(s, m, i, F.lit("flipto")) % 2 == 0).cast("int")).otherwise(label)
    scale = [F.exp(F.lit(3.0) * _uniform(s, m, F.lit(f"scale{j}"))) for j in range(20)]
    shift = [F.lit(100.0) * (F.lit(2.0) * _uniform(s, m, F.lit(f"shift{j}")) - F.lit(1.0)) for j in range(20)]
    start = F.unix_micros(F.to_timestamp(F.lit(SPAN_START)))
    ts = F.timestamp_micros(start + (_uniform(s, m, i, F.lit("ts")) * F.lit(float(SPAN_SECONDS * 1_000_000))).cast("long"))
    return rows.select(
        (F.col("id") + 1).alias("row_id"), "model", ts.alias("observed_ts"),
        *[(cols[j] * scale[j] + shift[j]).alias(f"f{j}") for j in range(20)],
        target.cast("long").alias("target"),
    )


def run_synthesize_labelled_table(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A synthetic twin of the labelled table: same models and row counts, fresh rows."""
    labelled = spark.read.parquet(f"{root}/labelled_rows.parquet")
    sizes = labelled.groupBy("model").agg(F.count_distinct("row_id").alias("n"))
    return synthesize(spark, sizes, seed)
