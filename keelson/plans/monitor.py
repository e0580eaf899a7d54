"""Monitoring flows: the drift check with its records, retraining on drift, and the
scheduled flows that chain training, drift checks and release decisions.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.exprs import MICROS_PER_SECOND, epoch_micros, floor_time
from keelson.operators import drift as D
from keelson.operators import history as H
from keelson.operators.rollout import release_rollout
from keelson.plans import drift as DP
from keelson.plans.registry import run_release_policy_backtest
from keelson.plans.training import train_and_register
from keelson.sources.tables import Store, fresh_folder, read_table

#: With fewer rows in a batch, the KS distance of unchanged features often exceeds its threshold.
MIN_DRIFT_ROWS = 100


def record_drift_runs(store: Store, summary: DataFrame) -> DataFrame:
    """Appends one drift_check run per model, the two drift gauges and an alert per drifted model."""
    token = uuid.uuid4().hex
    now = F.current_timestamp()
    flag = F.when(F.col("drift_detected"), F.lit("True")).otherwise(F.lit("False"))
    runs = summary.select(
        F.md5(F.concat_ws(":", F.lit(token), F.col("model"))).alias("run_id"),
        F.concat(F.lit("exp/"), F.col("model")).alias("experiment"), F.lit("drift_check").alias("run_name"),
        now.alias("start_time"), now.alias("end_time"), F.lit("FINISHED").alias("status"),
        F.create_map().cast("map<string,string>").alias("params"),
        F.map_filter(F.create_map(F.lit("ks_mean"), F.col("ks_mean"), F.lit("psi_mean"), F.col("psi_mean")),
                     lambda k, v: v.isNotNull()).alias("metrics"),
        F.create_map(F.lit("drift_detected"), flag, F.lit("model"), F.col("model")).alias("tags"),
    )
    store.append("tracking_runs", runs)
    gauges = summary.select(
        "model", F.explode(F.array(
            F.struct(F.lit("drift_ks_mean").alias("metric"), F.col("ks_mean").alias("value")),
            F.struct(F.lit("drift_psi_mean").alias("metric"), F.col("psi_mean").alias("value")),
        )).alias("_g")
    ).filter(F.col("_g.value").isNotNull()).select(
        now.alias("ts"), F.col("_g.metric").alias("metric"),
        F.create_map(F.lit("job"), F.lit("drift"), F.lit("model"), F.col("model")).alias("labels"),
        F.col("_g.value").alias("value"),
    )
    store.append("metric_samples", gauges)
    empty = store.read("deployments").limit(0)
    H.alert_events(runs, empty).write.mode("append").parquet(store.appended_path("alerts"))
    return runs


def drift_check_job(spark: SparkSession, store: Store, labelled: DataFrame, cutoff: str = D.DEFAULT_CUTOFF,
                    bins: int = 10) -> DataFrame:
    """Writes per-feature KS and PSI, records the runs, gauges and alerts; returns the per-model decision."""
    work = fresh_folder(spark, "drift-check")
    DP.feature_drift(labelled, cutoff, bins).write.mode("overwrite").parquet(os.path.join(work, "features"))
    per_feature = spark.read.parquet(os.path.join(work, "features"))
    DP.drift_decisions(labelled, per_feature, cutoff).write.mode("overwrite").parquet(os.path.join(work, "summary"))
    summary = spark.read.parquet(os.path.join(work, "summary"))
    record_drift_runs(store, summary)
    return summary


def run_drift_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-model drift decision; writes per-feature results, run rows, gauges and alerts."""
    return drift_check_job(spark, Store(spark, root, out), read_table(spark, root, "labelled_rows"))


def retrain_on_drift(spark: SparkSession, store: Store, labelled: DataFrame, cutoff: str = D.DEFAULT_CUTOFF) -> DataFrame:
    decision = drift_check_job(spark, store, labelled, cutoff)
    drifted = decision.filter(F.col("drift_detected")).select("model")
    if drifted.isEmpty():
        trained = None
    else:
        trained = train_and_register(spark, store, labelled, models=drifted)
    out = decision.select("model", "drift_detected", F.col("drift_detected").alias("retrained"))
    if trained is None:
        return out.select("*", F.lit(None).cast("int").alias("new_version"), F.lit(None).cast("double").alias("test_auc"))
    return out.join(trained.select("model", F.col("version").alias("new_version"), "test_auc"), "model", "left").select(
        "model", "drift_detected", "retrained",
        F.when(F.col("retrained"), F.col("new_version")).alias("new_version"),
        F.when(F.col("retrained"), F.col("test_auc")).alias("test_auc"),
    )


def run_retrain_on_drift(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Drift check, then a new registered version for every drifted model."""
    return retrain_on_drift(spark, Store(spark, root, out), read_table(spark, root, "labelled_rows"))


def run_train_then_monitor(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trains and registers every model, then checks its rows for drift; one row per model."""
    store = Store(spark, root, out)
    labelled = read_table(spark, root, "labelled_rows")
    trained = train_and_register(spark, store, labelled)
    decision = drift_check_job(spark, store, labelled)
    return trained.join(decision, "model", "left").select(
        "model", "version", "run_id", "test_auc", "test_acc", "ks_mean", "psi_mean",
        F.coalesce("drift_detected", F.lit(False)).alias("drift_detected"),
    )


def hourly_release_cycle(spark: SparkSession, root: str, min_rows: int = MIN_DRIFT_ROWS) -> DataFrame:
    """Replays the hourly schedule over the history, one row per model and hour in which it acted.

    An hour brings too few labelled rows to tell drift from chance, so the first hour of a
    day checks the rows of the day before, if there are ``min_rows``, and orders one
    retraining if they drifted. Canary versions are judged, rolled out, promoted and rolled
    back as in ``release_policy_backtest``: ``production`` is the version in production when
    the hour began, which its own and earlier promotions change for the hours after it.
    Recorded rollouts that started in the hour are given beside that.
    """
    labelled = read_table(spark, root, "labelled_rows")
    next_day = F.timestamp_micros(epoch_micros(floor_time("observed_ts", 86400)) + F.lit(86400 * MICROS_PER_SECOND))
    rows, base, batch, bk = DP.side_counts(labelled, batch_key=("hour", next_day))
    days = rows.filter(~F.col("_base")).groupBy("model", "hour").agg(F.count(F.lit(1)).alias("n_batch"))
    decisions = D.drift_decision(DP.per_feature_drift(base, batch, bk), ["model", "hour"])
    drift = days.join(decisions, ["model", "hour"], "left").withColumn(
        "retrain", F.coalesce("drift_detected", F.lit(False)) & (F.col("n_batch") >= min_rows))
    ticks = read_table(spark, root, "rollout_ticks")
    starts = ticks.groupBy("rollout_id").agg(F.min("ts").alias("_first"))
    rollouts = release_rollout(ticks).join(starts, "rollout_id").groupBy("model", floor_time("_first", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("rollouts"), F.count_if(F.col("state") == "approved").alias("approved"))
    key = ["model", "hour"]
    cycle = run_release_policy_backtest(spark, root).join(drift, key, "full").join(rollouts, key, "full")
    return cycle.select(
        *key, "n_batch", "ks_mean", "psi_mean", F.coalesce("retrain", F.lit(False)).alias("retrain"),
        "candidate", "production", "outcome", "decided_ts",
        F.coalesce(F.col("outcome") == "promoted", F.lit(False)).alias("promoted"),
        F.coalesce(F.col("outcome") == "rolled_back", F.lit(False)).alias("rolled_back"),
        F.coalesce("rollouts", F.lit(0)).alias("rollouts"), F.coalesce("approved", F.lit(0)).alias("approved"),
    )


def run_hourly_release_cycle(spark, root):
    """Per model and hour: retraining orders, canary decisions, promotions and rollbacks of the hourly schedule."""
    return hourly_release_cycle(spark, root)
