"""Structured Streaming jobs: the live paths of the platform.

Every job reads its input table as a file stream, keeps progress in a checkpoint
folder, and writes through a sink that gives the same result when a micro-batch is
replayed, so a stopped job restarted on the same checkpoint neither loses nor
repeats rows. Each ``start_*`` function returns the running query; the ``run_*``
functions process everything available (``availableNow``), close the remaining
event-time windows with an end-of-input marker, and return the sink table.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from keelson.functions.exprs import FEATURES, floor_time, is_number, norm_route, utc_day
from keelson.operators import drift as D
from keelson.operators import history as H
from keelson.operators import release as R
from keelson.operators import telemetry as T
from keelson.operators.rollout import (
    OUTPUT_SCHEMA,
    replay,
    result_row,
)
from keelson.plans import drift as DP
from keelson.plans import features as FP
from keelson.plans import scoring as SC
from keelson.plans import serving as SV
from keelson.sources import requests as REQ
from keelson.sources.tables import fresh_folder, read_table, same_days
from keelson.streaming import sinks

DEFAULT_DELAY = "7 hours"


class StreamDirs:
    """Checkpoint, sink and control folders of one streaming job."""

    def __init__(self, base: str):
        self.base = base
        self.checkpoint = os.path.join(base, "checkpoint")
        self.sink = os.path.join(base, "sink")
        self.quarantine = os.path.join(base, "quarantine")
        self.control = os.path.join(base, "control")


def _dirs(spark: SparkSession, name: str, base: str | None) -> StreamDirs:
    return StreamDirs(base or fresh_folder(spark, name))


def _run(query_factory, spark: SparkSession, dirs: StreamDirs):
    """Runs a query to the end of the available input."""
    query_factory().awaitTermination()


def _run_windows(start, spark: SparkSession, dirs: StreamDirs, schema, ts_col: str) -> DataFrame:
    """Runs a windowed query, ``start(dirs)``, to the end of the available input and returns
    all windows so far, those still open included.

    Open windows are closed from a throwaway copy of the checkpoint: an end-of-input row
    moves the copy's watermark past them. The job's own checkpoint never sees that row, so
    a later run goes on where this one stopped.
    """
    start(dirs).awaitTermination()
    end = StreamDirs(fresh_folder(spark, "stream-end"))
    sinks.copy_folder(spark, dirs.checkpoint, end.checkpoint)
    sinks.write_end_marker(spark, end.control, schema, ts_col)
    end.base = dirs.base
    start(end).awaitTermination()
    return sinks.read_batches(spark, dirs.sink, end.sink)


def _requests_stream(spark: SparkSession, root: str, dirs: StreamDirs, delay: str, max_files=None):
    raw = sinks.table_stream(spark, root, "served_requests", max_files)
    return raw, sinks.with_end_marker(raw, dirs.control, "ts").withWatermark("ts", delay).filter(
        sinks.before_end("ts")
    )


# ----------------------------------------------------------------------------- request ingest


def start_request_ingest(spark, root, dirs: StreamDirs, max_files=None):
    raw = sinks.table_stream(spark, root, "served_requests", max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        clean = T.clean_request_log(batch)
        sinks.append_new(clean, dirs.sink, "request_id", "ts")

    return (raw.writeStream.foreachBatch(merge).option("checkpointLocation", dirs.checkpoint)
            .trigger(availableNow=True).start())


def run_stream_request_ingest(spark: SparkSession, root: str, base: str | None = None, max_files=None) -> DataFrame:
    """Keeps the clean request log current; a copy arriving after its first copy adds nothing."""
    dirs = _dirs(spark, "stream-request-ingest", base)
    _run(lambda: start_request_ingest(spark, root, dirs, max_files), spark, dirs)
    return spark.read.parquet(dirs.sink).drop("day")


# ----------------------------------------------------------------------------- request counts


def start_request_counts(spark, root, dirs: StreamDirs, delay=DEFAULT_DELAY, max_files=None):
    _, s = _requests_stream(spark, root, dirs, delay, max_files)
    counts = (
        s.dropDuplicatesWithinWatermark(["request_id"])
        .withColumn("route", norm_route("route"))
        .groupBy(F.window("ts", "1 minute"), "model", "route", "status")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("model", "route", "status", F.col("window.start").alias("window_start"), "n")
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, dirs.sink, batch_id)

    return (counts.writeStream.foreachBatch(emit).outputMode("append").option("checkpointLocation", dirs.checkpoint)
            .trigger(availableNow=True).start())


def run_stream_request_counts(spark: SparkSession, root: str, base: str | None = None, delay=DEFAULT_DELAY,
                              max_files=None) -> DataFrame:
    """Request counts per model, route, status and minute from the streamed log."""
    dirs = _dirs(spark, "stream-request-counts", base)
    schema = sinks.table_stream(spark, root, "served_requests").schema
    return _run_windows(lambda d: start_request_counts(spark, root, d, delay, max_files), spark, dirs, schema, "ts")


# ----------------------------------------------------------------------------- gates


def start_gates(spark, root, dirs: StreamDirs, delay=DEFAULT_DELAY, size_s: int = 300, max_files=None):
    _, s = _requests_stream(spark, root, dirs, delay, max_files)
    win = f"{size_s} seconds"
    counts = (
        s.dropDuplicatesWithinWatermark(["request_id"])
        .withColumn("route", norm_route("route"))
        .filter(F.col("route").isNotNull())
        .groupBy("model", F.window("ts", win))
        .agg(*R._route_aggs())
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )
    aucs = H.stage_aucs(read_table(spark, root, "stage_events"), read_table(spark, root, "tracking_runs"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        g = R.gate_inputs(batch, size_s)
        promo = R.promotion_criteria(g, aucs).select("model", "window_start", "rps_canary", "err_canary",
                                                     "p90_primary", "p90_canary", "promote")
        back = R.rollback_criteria(g).select("model", "window_start", "rollback")
        out = promo.join(back, ["model", "window_start"])
        sinks.write_batch(out, dirs.sink, batch_id)

    return (counts.writeStream.foreachBatch(emit).outputMode("append").option("checkpointLocation", dirs.checkpoint)
            .trigger(availableNow=True).start())


def run_stream_gates(spark: SparkSession, root: str, base: str | None = None, delay=DEFAULT_DELAY,
                     max_files=None) -> DataFrame:
    """Promotion and rollback decisions per model and five-minute window, each window emitted once."""
    dirs = _dirs(spark, "stream-gates", base)
    schema = sinks.table_stream(spark, root, "served_requests").schema
    return _run_windows(lambda d: start_gates(spark, root, d, delay, max_files=max_files), spark, dirs, schema, "ts")


# ----------------------------------------------------------------------------- scoring


def start_score(spark, root, dirs: StreamDirs, max_files=None):
    raw = sinks.table_stream(spark, root, "served_requests", max_files)
    deployments = read_table(spark, root, "deployments")
    scaler = read_table(spark, root, "scaler_params")
    weights = read_table(spark, root, "layer_weights")

    def score(batch: DataFrame, batch_id: int) -> None:
        req = batch.select("request_id", "ts", "model", "route", "body").dropDuplicates(["request_id"]).withColumn(
            "day", utc_day("ts"))
        seen_path = os.path.join(dirs.base, "seen")
        if sinks.exists(spark, seen_path):
            # only earlier batches count, so a replayed batch rewrites the same output
            seen = same_days(spark.read.parquet(seen_path), batch.select(utc_day("ts").alias("day")))
            seen = seen.filter(F.col("batch_id") < batch_id)
            req = req.join(seen.select("day", "request_id"), ["day", "request_id"], "left_anti")
        checked = REQ.with_validation(req).drop("body")
        scored, rejected = SC.score_requests(spark, checked, deployments, scaler, weights)
        tag = F.lit(batch_id)
        scored.withColumn("batch_id", tag).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id").parquet(dirs.sink)
        rejected.withColumn("batch_id", tag).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id").parquet(dirs.quarantine)
        req.select("day", "request_id").withColumn("batch_id", tag).write.mode("append").partitionBy("day") \
            .parquet(seen_path)

    return (raw.writeStream.foreachBatch(score).option("checkpointLocation", dirs.checkpoint)
            .trigger(availableNow=True).start())


def run_stream_score(spark: SparkSession, root: str, base: str | None = None, max_files=None) -> DataFrame:
    """Scores each request once as it arrives; rejected requests go to the quarantine sink."""
    dirs = _dirs(spark, "stream-score", base)
    _run(lambda: start_score(spark, root, dirs, max_files), spark, dirs)
    return spark.read.parquet(dirs.sink).drop("batch_id")


# ----------------------------------------------------------------------------- drift


HOURLY_BINS = "model string, hour_start timestamp, feature string, bin int, in_range boolean, n long"


def start_drift(spark, root, dirs: StreamDirs, cutoff=D.DEFAULT_CUTOFF, bins: int = 10, max_files=None):
    """Bins every arriving value against the frozen baseline's cuts and counts per (model,
    hour, feature, bin). Each batch adds its own counts, so rows may come in any order and
    at any age; ids seen by earlier batches are looked up in the days of the batch only."""
    static = read_table(spark, root, "labelled_rows")
    rows = DP.distinct_rows(static).filter(D.is_baseline("observed_ts", cutoff))
    base = D.value_counts(D.long_values(rows, ["model"]), DP.G)
    frozen = os.path.join(dirs.base, "baseline")
    if not sinks.exists(spark, frozen):
        cuts = D.quantile_cuts(base, DP.G, bins)
        cuts.write.parquet(os.path.join(frozen, "cuts"))
        saved = spark.read.parquet(os.path.join(frozen, "cuts"))
        D.binned_counts(base, saved, DP.G).filter(F.col("bin").isNotNull()).select(
            *DP.G, "bin", F.col("n").alias("nb")).write.parquet(os.path.join(frozen, "bins"))
    cuts = spark.read.parquet(os.path.join(frozen, "cuts"))
    base_bins = spark.read.parquet(os.path.join(frozen, "bins"))

    if not sinks.exists(spark, dirs.sink):
        sinks.write_batch(spark.createDataFrame([], HOURLY_BINS), dirs.sink, -1)
    entries = [F.struct(F.lit("_rows").alias("feature"), F.lit(0.0).alias("value"))] + [
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES
    ]
    bin_, in_range = D.bin_column()

    def count(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(~D.is_baseline("observed_ts", cutoff)).dropDuplicates(["row_id"]).withColumn(
            "day", utc_day("observed_ts"))
        seen_path = os.path.join(dirs.base, "seen")
        if sinks.exists(spark, seen_path):
            # only earlier batches count, so a replayed batch rewrites the same counts
            ids = rows.select("day", "row_id", F.lit(batch_id).alias("batch_id")).schema
            seen = same_days(spark.read.schema(ids).parquet(seen_path), rows.select("day")).filter(F.col("batch_id") < batch_id)
            rows = rows.join(seen.select("day", "row_id"), ["day", "row_id"], "left_anti")
        long = rows.select("model", floor_time("observed_ts", 3600).alias("hour_start"), F.inline(F.array(*entries)))
        binned = long.filter((F.col("feature") == "_rows") | is_number("value")).join(
            cuts.select(*DP.G, "cuts", "n_cuts"), DP.G, "left")
        counts = binned.groupBy("model", "hour_start", "feature", bin_.cast("int").alias("bin"),
                                F.coalesce(in_range, F.lit(False)).alias("in_range")).agg(F.count(F.lit(1)).alias("n"))
        sinks.write_batch(counts, dirs.sink, batch_id)
        rows.select("day", "row_id").withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("day") \
            .parquet(seen_path)

    return (sinks.table_stream(spark, root, "labelled_rows", max_files).writeStream.foreachBatch(count)
            .option("checkpointLocation", dirs.checkpoint).trigger(availableNow=True).start())


def hourly_drift(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    """The drift of every hour by the rows that have arrived so far."""
    key = ["model", "hour_start"]
    counts = sinks.read_batches(spark, dirs.sink).groupBy(*key, "feature", "bin", "in_range").agg(F.sum("n").alias("n"))
    hours = counts.filter(F.col("feature") == "_rows").groupBy(*key).agg(F.sum("n").alias("n_batch"))
    base_bins, cuts = (spark.read.parquet(os.path.join(dirs.base, "baseline", name)) for name in ("bins", "cuts"))
    psi = D.psi_from_batch_bins(base_bins, cuts, counts.filter(F.col("feature") != "_rows"), DP.G, ["hour_start"])
    return hours.join(psi.groupBy(*key).agg(F.avg("psi").alias("psi_mean")), key, "left").select(
        *key, "n_batch", "psi_mean", F.coalesce(F.col("psi_mean") >= F.lit(D.PSI_THRESHOLD), F.lit(False)).alias("drifted"))


def run_stream_drift(spark: SparkSession, root: str, base: str | None = None, max_files=None) -> DataFrame:
    """Hourly mean PSI of newly observed rows against the frozen baseline."""
    dirs = _dirs(spark, "stream-drift", base)
    _run(lambda: start_drift(spark, root, dirs, max_files=max_files), spark, dirs)
    return hourly_drift(spark, dirs)


# ----------------------------------------------------------------------------- rollout


TICK_STATE = ("ts array<timestamp>, model array<string>, version array<int>, promote_ok array<boolean>, "
              "stable array<boolean>, approved array<boolean>")
TICK_COLUMNS = ["ts", "model", "version", "promote_ok", "stable", "approved"]


def _track(key, frames, state):
    """Keeps a rollout's ticks (bounded by its duration) and re-derives its outcome, so a
    tick that arrives after later ones still counts."""
    rid = key[0]
    parts = [f[TICK_COLUMNS] for f in frames]
    if state.exists:
        old = state.get
        parts.insert(0, pd.DataFrame({c: list(old[i]) for i, c in enumerate(TICK_COLUMNS)}))
    ticks = pd.concat(parts, ignore_index=True)
    ticks["ts"] = pd.to_datetime(ticks["ts"], utc=True)
    ticks = ticks.drop_duplicates(subset=["ts"]).sort_values("ts", kind="stable")
    st = replay(rid, ticks)
    state.update(tuple(ticks[c].tolist() for c in TICK_COLUMNS))
    out = pd.DataFrame([result_row(rid, st)])
    out["decided_ts"] = pd.to_datetime(out["decided_ts"], utc=True)
    out["n_ticks"] = len(ticks)
    yield out


def start_rollout(spark, root, dirs: StreamDirs, max_files=None):
    s = sinks.table_stream(spark, root, "rollout_ticks", max_files)
    tracked = s.groupBy("rollout_id").applyInPandasWithState(
        _track, OUTPUT_SCHEMA + ", n_ticks long", TICK_STATE, "update", GroupStateTimeout.NoTimeout
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert(batch, dirs.sink, ["rollout_id"], order=["n_ticks"])

    return (tracked.writeStream.foreachBatch(emit).outputMode("update").option("checkpointLocation", dirs.checkpoint)
            .trigger(availableNow=True).start())


def run_stream_rollout(spark: SparkSession, root: str, base: str | None = None, max_files=None) -> DataFrame:
    """Each rollout's step and decision, updated tick by tick; timeouts use tick times."""
    dirs = _dirs(spark, "stream-rollout", base)
    _run(lambda: start_rollout(spark, root, dirs, max_files), spark, dirs)
    return sinks.read_upserted(spark, dirs.sink).drop("n_ticks")


# ----------------------------------------------------------------------------- online features


def start_latest_features(spark, root, dirs: StreamDirs, max_files=None):
    from keelson.operators.features import latest_features

    s = sinks.table_stream(spark, root, "feature_history", max_files)

    def emit(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert(latest_features(batch), dirs.sink, ["entity_id"], order=["event_ts", "created_ts"])

    return (s.writeStream.foreachBatch(emit).option("checkpointLocation", dirs.checkpoint)
            .trigger(availableNow=True).start())


def run_stream_latest_features(spark: SparkSession, root: str, base: str | None = None, max_files=None) -> DataFrame:
    """The online feature table: each entity's newest row, upserted as history arrives."""
    dirs = _dirs(spark, "stream-latest-features", base)
    _run(lambda: start_latest_features(spark, root, dirs, max_files), spark, dirs)
    return sinks.read_upserted(spark, dirs.sink)


# ----------------------------------------------------------------------------- reference SQL
# DuckDB SQL stating the final table of each stream over the whole input: the batch answer.

STREAM_REQUEST_INGEST_SQL = SV.DEDUPE_REQUEST_LOG_SQL
STREAM_LATEST_FEATURES_SQL = FP.LATEST_FEATURES_SQL
STREAM_SCORE_SQL = SC.SCORE_LOGGED_REQUESTS_SQL

STREAM_REQUEST_COUNTS_SQL = f"""
WITH {SV._DISTINCT_REQUESTS}
SELECT model, route, status, {SV._window_start(60)} AS window_start, count(*) AS n
FROM requests GROUP BY ALL
"""

STREAM_GATES_SQL = f"""
WITH p AS ({SV.PROMOTION_GATE_SQL}),
     b AS ({SV.ROLLBACK_GATE_SQL})
SELECT p.model, p.window_start, p.rps_canary, p.err_canary, p.p90_primary, p.p90_canary, p.promote, b.rollback
FROM p JOIN b USING (model, window_start)
"""

STREAM_DRIFT_SQL = (
    DP.DAILY_DRIFT_SQL.replace(
        "('1970-01-01'::DATE + (epoch_us(observed_ts) // 86400000000)::INTEGER) AS day",
        "to_timestamp((epoch_us(observed_ts) - epoch_us(observed_ts) % 3600000000) / 1000000) AS day", 1)
    .rsplit("SELECT dd.model", 1)[0]
    + """SELECT dd.model, dd.day AS hour_start, dd.n_batch, m.psi_mean, coalesce(m.psi_mean >= 0.25, false) AS drifted
FROM days dd LEFT JOIN means m USING (model, day)
"""
)
