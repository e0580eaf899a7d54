"""Serving telemetry: counts, rates, latency histograms and quantiles, gauges.

Inputs are the request log (one row per logged scoring request, copies possible)
and scraped metric samples. Windows are epoch-aligned ``[start, start + size)``
over the request start time. Every aggregate is a plain ``groupBy`` with partial
aggregation, so a hot model is reduced map-side before the shuffle. Sliding
windows count per slide step first and only then fan the small counts out to
the windows that contain them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.exprs import (
    LATENCY_BOUNDS,
    bucket_quantile,
    cumulative_counts,
    floor_time,
    key_bucket,
    norm_route,
    seconds_between,
    utc_day,
    epoch_micros,
    MICROS_PER_SECOND,
    steps_per_window,
)

REQUEST_COLUMNS = ["request_id", "ts", "logged_ts", "model", "route", "status", "latency_ms", "batch_size"]


def distinct_requests(raw: DataFrame, columns: Sequence[str] = REQUEST_COLUMNS) -> DataFrame:
    """One row per ``request_id`` (copies are identical), route trimmed and lower-cased.

    Only the named columns are carried through the de-duplicating shuffle, so the
    request body stays behind unless asked for.
    """
    cols = list(columns)
    out = raw.select(*cols).dropDuplicates(["request_id"])
    if "route" in cols:
        out = out.withColumn("route", norm_route("route"))
    return out


def clean_request_log(raw: DataFrame) -> DataFrame:
    """The clean request log: normalised route, acceptance flag and lateness."""
    d = distinct_requests(raw)
    return d.select(
        "request_id", "ts", "logged_ts", "model", "route", "status", "latency_ms", "batch_size",
        (~F.col("status").isin("400", "422")).alias("accepted"),
        seconds_between("logged_ts", "ts").alias("lateness_s"),
    )


def request_counts(req: DataFrame, size_s: int = 3600) -> DataFrame:
    """Requests per (model, route, status, window) and their running total per series."""
    w = floor_time("ts", size_s).alias("window_start")
    counts = req.groupBy("model", "route", "status", w).agg(F.count(F.lit(1)).alias("n"))
    series = Window.partitionBy("model", "route", "status").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.withColumn("cumulative", F.sum("n").over(series))


def latency_histogram(req: DataFrame, size_s: int = 3600) -> DataFrame:
    """Cumulative latency buckets, sum and count per (model, route, window)."""
    r = req.filter(F.col("route").isNotNull() & F.col("latency_ms").isNotNull())
    return r.groupBy("model", "route", floor_time("ts", size_s).alias("window_start")).agg(
        F.array(*cumulative_counts("latency_ms")).alias("buckets"),
        F.sum("latency_ms").alias("total_ms"),
        F.count("latency_ms").alias("n"),
    )


def latency_quantiles(req: DataFrame, size_s: int = 300, qs=(0.5, 0.9)) -> DataFrame:
    h = latency_histogram(req, size_s)
    return h.select(
        "model", "route", "window_start", "n",
        *[bucket_quantile(q, "buckets").alias(f"p{int(round(q * 100))}") for q in qs],
    )


def _fan_out(counts: DataFrame, step_s: int, size_s: int, key: str = "_step") -> DataFrame:
    """Each step's counts go to every window of ``size_s`` sliding by ``step_s`` that holds the step."""
    k = steps_per_window(size_s, step_s)
    shifts = F.sequence(F.lit(0), F.lit(k - 1))
    start = lambda j: F.timestamp_micros(epoch_micros(key) - j * F.lit(step_s * MICROS_PER_SECOND))
    return counts.withColumn("window_start", F.explode(F.transform(shifts, start))).drop(key)


def request_rate(req: DataFrame, size_s: int = 300, slide_s: int = 60) -> DataFrame:
    r = req.filter(F.col("route").isNotNull())
    per_step = r.groupBy("model", "route", "status", floor_time("ts", slide_s).alias("_step")).agg(
        F.count(F.lit(1)).alias("n")
    )
    win = _fan_out(per_step, slide_s, size_s).groupBy("model", "route", "status", "window_start").agg(
        F.sum("n").alias("n")
    )
    return win.withColumn("rate", F.col("n") / F.lit(float(size_s)))


def error_rate(req: DataFrame, size_s: int = 300) -> DataFrame:
    r = req.filter(F.col("route").isNotNull())
    agg = r.groupBy("model", "route", floor_time("ts", size_s).alias("window_start")).agg(
        F.count_if(F.col("status") == "200").alias("ok"),
        F.count_if(F.col("status") != "200").alias("errors"),
    )
    s = F.lit(float(size_s))
    rate = (F.col("errors") / s) / F.greatest((F.col("ok") + F.col("errors")) / s, F.lit(1e-9))
    return agg.withColumn("error_rate", rate)


def traffic_split(req: DataFrame, size_s: int = 60) -> DataFrame:
    r = req.filter((F.col("status") == "200") & F.col("route").isin("primary", "canary"))
    agg = r.groupBy("model", floor_time("ts", size_s).alias("window_start")).agg(
        F.count_if(F.col("route") == "primary").alias("_p"), F.count_if(F.col("route") == "canary").alias("_c")
    )
    s = F.lit(float(size_s))
    return agg.select(
        "model", "window_start",
        (F.col("_p") / s).alias("primary_rps"),
        (F.col("_c") / s).alias("canary_rps"),
        (F.col("_c") / (F.col("_p") + F.col("_c"))).alias("canary_share"),
    )


def log_lateness(req: DataFrame, late_after_s: float = 300.0) -> DataFrame:
    lat = seconds_between("logged_ts", "ts")
    return req.groupBy("model", floor_time("ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lat > F.lit(late_after_s)).alias("late"),
        F.max(lat).alias("max_lateness_s"),
    )


def approx_latency_quantiles(req: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 2000) -> DataFrame:
    """Per (model, route, UTC day) quantiles from a mergeable sketch; rank error ~ 1 / accuracy."""
    r = req.filter(F.col("route").isNotNull() & F.col("latency_ms").isNotNull())
    agg = r.groupBy("model", "route", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_ms", list(qs), accuracy).alias("_q"),
    )
    return agg.select(
        "model", "route", "day", "n",
        *[F.col("_q")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(qs)],
    )


def assign_routes(req: DataFrame, percent: int = 25, seed: int = 42) -> DataFrame:
    """Canary for a seeded hash bucket below ``percent``; raising it only moves primary to canary."""
    if not 0 <= percent <= 100:
        raise ValueError("percent must be within 0..100")
    b = key_bucket("request_id", seed, 100)
    return req.select("request_id", "model").dropDuplicates(["request_id"]).select(
        "request_id", "model", b.alias("bucket"),
        F.when(b < F.lit(percent), F.lit("canary")).otherwise(F.lit("primary")).alias("route"),
    )


# ----------------------------------------------------------------------------- scraped samples


def series_key(labels: str = "labels"):
    """A comparable key for a label map (maps cannot be grouped on directly)."""
    return F.array_sort(F.map_entries(F.col(labels)))


def counter_increases(samples: DataFrame, metric: str) -> DataFrame:
    """Per sample of a cumulative counter: the increase since the previous sample of
    its series, or the value itself after a reset; NULL for a series' first sample.

    A series is a bounded stream of scrapes (one per scrape interval), so ordering
    within a series is a small per-key sort.
    """
    s = samples.filter(F.col("metric") == metric).withColumn("_series", series_key())
    w = Window.partitionBy("_series").orderBy("ts", "value")
    prev = F.lag("value").over(w)
    inc = F.when(prev.isNull(), F.lit(None).cast("double")).when(F.col("value") >= prev, F.col("value") - prev).otherwise(
        F.col("value")
    )
    return s.withColumn("increase", inc)


def counter_rate(samples: DataFrame, size_s: int = 300, metric: str = "fastapi_requests_total") -> DataFrame:
    inc = counter_increases(samples, metric)
    lab = F.col("labels")
    agg = inc.groupBy("_series", floor_time("ts", size_s).alias("window_start")).agg(
        F.first("labels").alias("labels"), F.coalesce(F.sum("increase"), F.lit(0.0)).alias("increase")
    )
    return agg.select(
        lab["model"].alias("model"), lab["instance"].alias("instance"), lab["route"].alias("route"),
        lab["status"].alias("status"), "window_start", "increase",
        (F.col("increase") / F.lit(float(size_s))).alias("rate"),
    )


def _le_label(bound: float) -> str:
    return str(int(bound)) if float(bound).is_integer() else str(bound)


def scraped_latency_quantile(samples: DataFrame, size_s: int = 300, qs=(0.5, 0.9)) -> DataFrame:
    inc = counter_increases(samples, "fastapi_inference_latency_ms_bucket")
    lab = F.col("labels")
    le = lab["le"]
    grouped = inc.groupBy(lab["model"].alias("model"), lab["route"].alias("route"),
                          floor_time("ts", size_s).alias("window_start"))
    sums = [F.coalesce(F.sum(F.when(le == _le_label(b), F.col("increase"))), F.lit(0.0)) for b in LATENCY_BOUNDS]
    sums.append(F.coalesce(F.sum(F.when(le == "+Inf", F.col("increase"))), F.lit(0.0)))
    agg = grouped.agg(F.array(*sums).alias("_b"))
    return agg.select(
        "model", "route", "window_start", F.element_at("_b", -1).alias("total"),
        *[bucket_quantile(q, "_b").alias(f"p{int(round(q * 100))}") for q in qs],
    )


GAUGES = ["model_test_auc", "model_test_acc", "model_version", "canary_traffic_percent"]


def gauge_latest(samples: DataFrame, metrics: Sequence[str] = GAUGES) -> DataFrame:
    """Latest non-NaN sample of every gauge series."""
    s = samples.filter(F.col("metric").isin(*metrics) & ~F.isnan("value"))
    agg = s.groupBy("metric", series_key().alias("_series")).agg(
        F.max_by(F.struct("ts", "value", "labels"), "ts").alias("_last")
    )
    lab = F.col("_last.labels")
    return agg.select(
        "metric", lab["model"].alias("model"), lab["instance"].alias("instance"), lab["stage"].alias("stage"),
        lab["route"].alias("route"), F.col("_last.ts").alias("ts"), F.col("_last.value").alias("value"),
    )
