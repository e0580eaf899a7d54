"""Release decisions: canary promotion, rollback and stability gates, rollouts, alerts.

The gates read one conditional aggregate per (model, window): request and error
counts and cumulative latency buckets for each route, all computed in a single
``groupBy``, so every criterion is a projection of the same row. A missing rate
counts as 0; a missing p90 follows each criterion's own rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.exprs import (
    LATENCY_BOUNDS, MICROS_PER_SECOND, bucket_quantile, epoch_micros, floor_time, steps_per_window,
)

ROUTES = ("primary", "canary")

# Promotion thresholds of the canary evaluation.
AUC_DELTA_MIN = -0.005
LATENCY_RATIO_MAX = 1.1
MAX_ERROR_RATE = 0.01
MIN_CANARY_RPS = 0.02
ERROR_RATIO_MAX = 1.2
# Rollback thresholds.
ROLLBACK_LATENCY_RATIO = 1.3
ROLLBACK_ERROR_RATE = 0.05
# Stability thresholds of a rollout step.
STABLE_MIN_RPS = 0.02
STABLE_MAX_ERROR = 0.02


def _route_aggs(step_col: str = "_step") -> list:
    aggs = []
    for r in ROUTES:
        on = F.col("route") == r
        aggs.append(F.count_if(on & (F.col("status") == "200")).alias(f"ok_{r}"))
        aggs.append(F.count_if(on & (F.col("status") != "200")).alias(f"e_{r}"))
        lat = F.when(on, F.col("latency_ms"))
        aggs += [F.count_if(lat <= F.lit(b)).alias(f"b{i}_{r}") for i, b in enumerate(LATENCY_BOUNDS)]
        aggs.append(F.count(lat).alias(f"b{len(LATENCY_BOUNDS)}_{r}"))
    return aggs


def _count_cols() -> list[str]:
    cols = []
    for r in ROUTES:
        cols += [f"ok_{r}", f"e_{r}"] + [f"b{i}_{r}" for i in range(len(LATENCY_BOUNDS) + 1)]
    return cols


def route_window_counts(req: DataFrame, size_s: int = 300, slide_s: int | None = None) -> DataFrame:
    """Per (model, window_start): per-route successes, errors and latency buckets.

    For sliding windows the counts are taken per slide step and summed into the
    windows holding each step, so a row is never copied per window.
    """
    r = req.filter(F.col("route").isNotNull())
    slide_s = slide_s or size_s
    per_step = r.groupBy("model", floor_time("ts", slide_s).alias("window_start")).agg(*_route_aggs())
    return per_step if slide_s == size_s else sum_steps(per_step, size_s, slide_s)


def sum_steps(per_step: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    """Counts of windows from those of shorter ones, whose length divides ``slide_s``."""
    k = steps_per_window(size_s, slide_s)
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda j: F.timestamp_micros(epoch_micros(floor_time("window_start", slide_s)) - j * F.lit(slide_s * MICROS_PER_SECOND)),
    )
    fanned = per_step.withColumn("window_start", F.explode(starts))
    return fanned.groupBy("model", "window_start").agg(*[F.sum(c).alias(c) for c in _count_cols()])


def gate_inputs(counts: DataFrame, size_s: int) -> DataFrame:
    """Rates, error shares and p90 per route from :func:`route_window_counts`."""
    s = F.lit(float(size_s))
    cols = [F.col("model"), F.col("window_start")]
    for r in ROUTES:
        rps = F.col(f"ok_{r}") / s
        err = (F.col(f"e_{r}") / s) / F.greatest(rps + F.col(f"e_{r}") / s, F.lit(1e-9))
        buckets = F.array(*[F.col(f"b{i}_{r}") for i in range(len(LATENCY_BOUNDS) + 1)])
        cols += [rps.alias(f"rps_{r}"), err.alias(f"err_{r}"), bucket_quantile(0.9, buckets).alias(f"p90_{r}")]
    return counts.select(*cols)


def promotion_criteria(g: DataFrame, aucs: DataFrame | None = None, min_canary_rps: float = MIN_CANARY_RPS,
                       auc_delta_min: float = AUC_DELTA_MIN, latency_ratio_max: float = LATENCY_RATIO_MAX,
                       max_error_rate: float = MAX_ERROR_RATE) -> DataFrame:
    """The four promotion criteria per window and their conjunction.

    ``aucs`` has (model, auc_prod, auc_canary); it is one row per model.
    """
    if aucs is None:
        g = g.withColumn("auc_prod", F.lit(None).cast("double")).withColumn("auc_canary", F.lit(None).cast("double"))
    else:
        g = g.join(aucs, "model", "left")
    auc_ok = (F.col("auc_canary") - F.col("auc_prod") >= F.lit(auc_delta_min)) | F.col("auc_canary").isNull() | F.col(
        "auc_prod"
    ).isNull()
    traffic_ok = F.col("rps_canary") >= F.lit(min_canary_rps)
    latency_ok = (F.col("p90_canary") <= F.col("p90_primary") * F.lit(latency_ratio_max)) | F.col(
        "p90_canary"
    ).isNull() | F.col("p90_primary").isNull()
    error_ok = (F.col("err_canary") <= F.lit(max_error_rate)) & (
        F.col("err_canary") <= F.col("err_primary") * F.lit(ERROR_RATIO_MAX)
    )
    return g.select(
        "model", "window_start", "rps_primary", "rps_canary", "err_primary", "err_canary", "p90_primary",
        "p90_canary", "auc_prod", "auc_canary",
        auc_ok.alias("auc_ok"), traffic_ok.alias("traffic_ok"), latency_ok.alias("latency_ok"),
        error_ok.alias("error_ok"), (auc_ok & traffic_ok & latency_ok & error_ok).alias("promote"),
    )


def rollback_criteria(g: DataFrame, latency_ratio: float = ROLLBACK_LATENCY_RATIO,
                      error_rate_max: float = ROLLBACK_ERROR_RATE) -> DataFrame:
    latency_bad = F.coalesce(F.col("p90_primary") > F.col("p90_canary") * F.lit(latency_ratio), F.lit(False))
    errors_bad = F.col("err_primary") > F.lit(error_rate_max)
    return g.select(
        "model", "window_start", "p90_primary", "p90_canary", "err_primary",
        latency_bad.alias("latency_bad"), errors_bad.alias("errors_bad"), (latency_bad | errors_bad).alias("rollback"),
    )


def stability_criteria(g: DataFrame, min_rps: float = STABLE_MIN_RPS, max_err: float = STABLE_MAX_ERROR) -> DataFrame:
    stable = (F.col("rps_canary") >= F.lit(min_rps)) & (F.col("err_canary") <= F.lit(max_err))
    return g.select("model", "window_start", "rps_canary", "err_canary", stable.alias("stable"))


def promotion_gate(req: DataFrame, aucs: DataFrame | None, size_s: int = 300, **thresholds) -> DataFrame:
    return promotion_criteria(gate_inputs(route_window_counts(req, size_s), size_s), aucs, **thresholds)


def rollback_gate(req: DataFrame, size_s: int = 300, **thresholds) -> DataFrame:
    return rollback_criteria(gate_inputs(route_window_counts(req, size_s), size_s), **thresholds)


def stability_gate(req: DataFrame, size_s: int = 900, slide_s: int = 60, **thresholds) -> DataFrame:
    return stability_criteria(gate_inputs(route_window_counts(req, size_s, slide_s), size_s), **thresholds)
