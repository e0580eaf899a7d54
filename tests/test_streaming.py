"""Streams equal their batch queries, also after a stop and a restart on the same checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from keelson.operators.rollout import release_rollout
from keelson.plans import serving
from keelson.streaming import jobs


def split_table(spark, src_root, name, dest_root, parts=3, order="ts"):
    """Writes a table as several time-ordered files, the way a log folder fills up."""
    df = spark.read.parquet(f"{src_root}/{name}.parquet")
    folder = os.path.join(dest_root, name)
    bucket = F.ntile(parts).over(Window.orderBy(order))
    tagged = df.withColumn("_part", bucket)
    for p in range(1, parts + 1):
        tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return folder


def copy_static(spark, src_root, dest_root, names):
    for n in names:
        spark.read.parquet(f"{src_root}/{n}.parquet").write.mode("overwrite").parquet(os.path.join(dest_root, f"{n}.parquet"))


def test_request_ingest_restart_equals_batch(spark, small, scratch):
    split_table(spark, small, "served_requests", scratch, parts=3, order="logged_ts")
    dirs = jobs.StreamDirs(os.path.join(scratch, "ingest"))
    q = jobs.start_request_ingest(spark, scratch, dirs, max_files=1)
    q.awaitTermination()
    first = spark.read.parquet(dirs.sink).count()
    q = jobs.start_request_ingest(spark, scratch, dirs, max_files=1)
    q.awaitTermination()
    out = spark.read.parquet(dirs.sink).drop("day")
    batch = serving.run_dedupe_request_log(spark, small, target=os.path.join(scratch, "clean"))
    assert first == out.count() == batch.count()
    assert sorted(out.collect()) == sorted(batch.select(*out.columns).collect())


def test_request_counts_equal_batch_windows(spark, small, scratch):
    split_table(spark, small, "served_requests", scratch, parts=2, order="logged_ts")
    out = jobs.run_stream_request_counts(spark, scratch, base=os.path.join(scratch, "counts"), max_files=1)
    req = serving.requests(spark, small)
    from keelson.functions.exprs import floor_time

    batch = req.groupBy("model", "route", "status", floor_time("ts", 60).alias("window_start")).count()
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(map(key, out.collect())) == sorted(map(key, batch.collect()))


def test_gates_equal_batch(spark, small, scratch):
    split_table(spark, small, "served_requests", scratch, parts=2, order="logged_ts")
    copy_static(spark, small, scratch, ["stage_events", "tracking_runs"])
    out = jobs.run_stream_gates(spark, scratch, base=os.path.join(scratch, "gates"), max_files=1)
    promo = serving.run_promotion_gate(spark, small)
    back = serving.run_rollback_gate(spark, small)
    batch = promo.join(back.select("model", "window_start", "rollback"), ["model", "window_start"]).select(*out.columns)
    assert out.count() == batch.count()
    assert out.exceptAll(batch).count() == 0


def test_rollout_stream_equals_batch(spark, small, scratch):
    split_table(spark, small, "rollout_ticks", scratch, parts=4, order="ts")
    base = os.path.join(scratch, "rollout")
    dirs = jobs.StreamDirs(base)
    q = jobs.start_rollout(spark, scratch, dirs, max_files=1)
    q.awaitTermination()
    out = jobs.run_stream_rollout(spark, scratch, base=base)
    batch = release_rollout(spark.read.parquet(f"{small}/rollout_ticks.parquet"))
    assert sorted(out.select(*batch.columns).collect()) == sorted(batch.collect())


def test_stream_drift_takes_rows_of_any_age_in_any_order(spark, small, scratch):
    """The newest rows come first, then all rows, so that many come twice."""
    rows = spark.read.parquet(f"{small}/labelled_rows.parquet")
    for part in (rows.filter("observed_ts >= '2026-11-27'"), rows):
        part.coalesce(1).write.mode("append").parquet(os.path.join(scratch, "labelled_rows"))
    out = jobs.run_stream_drift(spark, scratch, base=os.path.join(scratch, "drift"), max_files=1)
    once = jobs.run_stream_drift(spark, small)
    as_text = lambda df: sorted((r.model, r.hour_start, r.n_batch, f"{r.psi_mean or 0:.9f}", r.drifted) for r in df.collect())
    assert as_text(out) == as_text(once)


def test_score_stream_scores_each_request_once(spark, small, scratch):
    split_table(spark, small, "served_requests", scratch, parts=3, order="logged_ts")
    copy_static(spark, small, scratch, ["deployments", "scaler_params", "layer_weights"])
    out = jobs.run_stream_score(spark, scratch, base=os.path.join(scratch, "score"), max_files=1)
    from keelson.plans import scoring

    batch = scoring.run_score_logged_requests(spark, small)
    key = ["request_id", "position"]
    assert out.count() == out.select(*key).distinct().count() == batch.count()
    joined = out.alias("s").join(batch.alias("b"), key)
    assert joined.filter("abs(s.probability - b.probability) > 1e-12 or s.version <> b.version").count() == 0


def test_gates_survive_a_stop_and_restart(spark, small, scratch):
    df = spark.read.parquet(f"{small}/served_requests.parquet")
    half = df.select(F.percentile_approx(F.unix_micros("logged_ts"), 0.5)).first()[0]
    folder = os.path.join(scratch, "served_requests")
    copy_static(spark, small, scratch, ["stage_events", "tracking_runs"])
    df.filter(F.unix_micros("logged_ts") <= half).coalesce(1).write.mode("append").parquet(folder)
    base = os.path.join(scratch, "gates")
    jobs.start_gates(spark, scratch, jobs.StreamDirs(base)).awaitTermination()
    df.filter(F.unix_micros("logged_ts") > half).coalesce(1).write.mode("append").parquet(folder)
    out = jobs.run_stream_gates(spark, scratch, base=base)
    promo = serving.run_promotion_gate(spark, small)
    back = serving.run_rollback_gate(spark, small)
    batch = promo.join(back.select("model", "window_start", "rollback"), ["model", "window_start"]).select(*out.columns)
    assert out.count() == batch.count()
    assert out.exceptAll(batch).count() == 0


def _two_halves(spark, small, scratch, name, ts_col):
    df = spark.read.parquet(f"{small}/{name}.parquet")
    half = df.select(F.percentile_approx(F.unix_micros(ts_col), 0.5)).first()[0]
    folder = os.path.join(scratch, name)
    df.filter(F.unix_micros(ts_col) <= half).coalesce(1).write.mode("append").parquet(folder)
    return lambda: df.filter(F.unix_micros(ts_col) > half).coalesce(1).write.mode("append").parquet(folder)


def test_counts_and_hourly_drift_survive_a_restart(spark, small, scratch):
    from keelson.functions.exprs import floor_time
    from keelson.operators import drift as D
    from keelson.plans import drift as DP

    rest = _two_halves(spark, small, scratch, "served_requests", "logged_ts")
    counts_base = os.path.join(scratch, "counts")
    jobs.start_request_counts(spark, scratch, jobs.StreamDirs(counts_base)).awaitTermination()
    rest()
    counts = jobs.run_stream_request_counts(spark, scratch, base=counts_base)
    batch = serving.requests(spark, small).groupBy("model", "route", "status", floor_time("ts", 60).alias("window_start")).count()
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(map(key, counts.collect())) == sorted(map(key, batch.collect()))

    rest = _two_halves(spark, small, scratch, "labelled_rows", "observed_ts")
    drift_base = os.path.join(scratch, "drift")
    jobs.start_drift(spark, scratch, jobs.StreamDirs(drift_base)).awaitTermination()
    rest()
    out = jobs.run_stream_drift(spark, scratch, base=drift_base)
    rows = DP.distinct_rows(spark.read.parquet(f"{small}/labelled_rows.parquet"))
    hours = rows.filter(~D.is_baseline("observed_ts", D.DEFAULT_CUTOFF)).groupBy(
        "model", floor_time("observed_ts", 3600).alias("hour_start")).count()
    assert sorted((r.model, r.hour_start, r.n_batch) for r in out.collect()) == sorted(tuple(r) for r in hours.collect())


def test_request_counts_go_on_after_more_files_arrive(spark, data_dir, scratch):
    full = spark.read.parquet(os.path.join(data_dir, "sf0.001", "served_requests.parquet"))
    halves = full.withColumn("half", F.ntile(2).over(Window.orderBy("logged_ts")))
    for half in (1, 2):
        halves.filter(F.col("half") == half).drop("half").coalesce(1).write.mode("append").parquet(
            os.path.join(scratch, "served_requests"))
        out = jobs.run_stream_request_counts(spark, scratch, base=os.path.join(scratch, "job"))
        seen = halves.filter(F.col("half") <= half).select("request_id").distinct().count()
        assert out.agg(F.sum("n")).first()[0] == seen
