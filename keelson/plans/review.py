"""Release reviews: what a version is, how it would and did serve, and what each release changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.exprs import (
    FEATURES, bucket_quantile, clean_number, cumulative_counts, norm_route, seconds_between, utc_day,
)
from keelson.operators import history as H
from keelson.operators import metrics as M
from keelson.operators import model as NN
from keelson.operators import prepare as P
from keelson.operators.ranks import exact_quantiles
from keelson.plans.scoring import artefact_versions, deployment_intervals, standardised_vector
from keelson.plans.serving import requests
from keelson.sources import requests as REQ
from keelson.sources.tables import Store, fresh_folder, read_table

MEDIAN_AND_P90 = [(1, 2), (9, 10)]
CARD_PARAMS = ("epochs", "batch_size", "learning_rate", "dropout", "hidden_units")


def model_card(stage_events: DataFrame, runs: DataFrame, scaler_params: DataFrame) -> DataFrame:
    """One row per registered version: its training run, its stays in each stage and its scaler."""
    stays = H.stage_durations(stage_events).groupBy("model", "version").agg(
        F.array_sort(F.collect_list(F.struct("stay_no", "stage", "entered_ts"))).alias("_stays"))
    latest = stage_events.groupBy("model", "version").agg(F.max_by("run_id", "seq").alias("run_id"))
    trained = runs.select(
        "run_id", F.col("start_time").alias("trained_ts"),
        *[F.regexp_replace(F.try_element_at("params", F.lit(p)), r"^\s+|\s+$", "").alias(p) for p in CARD_PARAMS],
        *[clean_number(F.try_element_at("metrics", F.lit(m))).alias(m) for m in ("test_auc", "test_acc")])
    scalers = scaler_params.dropDuplicates(["model", "version", "feature"]).groupBy("model", "version").agg(
        F.array_sort(F.collect_list(F.struct("position", "feature", "mean", "scale"))).alias("_scaler"))
    return (
        latest.join(stays, ["model", "version"]).join(trained, "run_id", "left").join(scalers, ["model", "version"], "left")
        .select("model", "version", "run_id", "trained_ts", *CARD_PARAMS, "test_auc", "test_acc",
                F.element_at("_stays", -1)["stage"].alias("stage"), F.col("_stays.stage").alias("stages"),
                F.col("_stays.entered_ts").alias("entered"), F.col("_scaler.feature").alias("scaler_features"),
                F.col("_scaler.mean").alias("scaler_means"), F.col("_scaler.scale").alias("scaler_scales")))


def label_delay(labelled: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per model and day, how many rows have a label and how long the first one took."""
    known = arrivals.groupBy("row_id").agg(F.min("known_ts").alias("known_ts"))
    rows = labelled.select("row_id", "model", "observed_ts").dropDuplicates(["row_id"]).join(known, "row_id", "left")
    by = ["model", "day"]
    counts = rows.groupBy("model", utc_day("observed_ts").alias("day"), seconds_between("known_ts", "observed_ts").alias("delay")).agg(
        F.count(F.lit(1)).alias("n"))
    quantiles = exact_quantiles(counts.filter(F.col("delay").isNotNull()), by, "delay", "n", MEDIAN_AND_P90)
    days = counts.groupBy(*by).agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("delay").isNotNull(), F.col("n"))), F.lit(0)).alias("n_known"),
        F.max("delay").alias("max_s"))
    return days.join(quantiles, by, "left").select(
        *by, "n_rows", "n_known", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"), "max_s")


def inference_run_latency(runs: DataFrame, req: DataFrame) -> DataFrame:
    """Latency percentiles of recorded inference runs beside those of the successful requests."""
    recorded = runs.filter(F.col("run_name") == "inference").select(
        F.coalesce(F.try_element_at("tags", F.lit("model")), F.regexp_replace("experiment", "^exp/", "")).alias("model"),
        norm_route(F.try_element_at("tags", F.lit("route"))).alias("route"), utc_day("start_time").alias("day"),
        F.lit("run").alias("side"), clean_number(F.try_element_at("metrics", F.lit("inference_latency_ms"))).alias("latency"))
    served = req.filter(F.col("status") == "200").select(
        "model", norm_route("route").alias("route"), utc_day("ts").alias("day"), F.lit("request").alias("side"),
        clean_number("latency_ms").alias("latency"))
    by = ["model", "route", "day"]
    counts = recorded.unionByName(served).filter(F.col("route").isNotNull() & F.col("latency").isNotNull()).groupBy(
        *by, "side", "latency").agg(F.count(F.lit(1)).alias("n"))
    sides = exact_quantiles(counts, [*by, "side"], "latency", "n", MEDIAN_AND_P90)

    def of(side: str, value):
        return F.max(F.when(F.col("side") == side, value))

    return sides.groupBy(*by).agg(
        *[F.coalesce(of(s, F.col("_n")), F.lit(0)).cast("long").alias(f"n_{s}s") for s in ("run", "request")],
        *[of(s, F.col("_q")[i]).alias(f"{s}_{p}") for i, p in enumerate(("p50", "p90")) for s in ("run", "request")])


def release_impact(deployments: DataFrame, req: DataFrame, hours: int = 24) -> DataFrame:
    """Traffic, errors and latency of the primary route before and after every promotion and rollback.

    Requests meet releases by model and day, so each is compared with nearby releases only.
    """
    releases = deployments.filter(F.col("action").isin("promote", "rollback")).select("seq", "model", "action", "ts")
    span = F.make_dt_interval(hours=F.lit(hours))
    near = releases.select("seq", "model", F.col("ts").alias("released"), F.explode(
        F.sequence(utc_day(F.col("ts") - span), utc_day(F.col("ts") + span))).alias("day"))
    primary = req.filter(norm_route("route") == "primary").select(
        "model", "ts", "status", clean_number("latency_ms").alias("latency"), utc_day("ts").alias("day"))
    sides = (
        primary.join(near, ["model", "day"])
        .filter((F.col("ts") >= F.col("released") - span) & (F.col("ts") < F.col("released") + span))
        .groupBy("seq", F.when(F.col("ts") < F.col("released"), "before").otherwise("after").alias("side"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") != "200").alias("failed"),
             F.array(*cumulative_counts("latency")).alias("buckets"))
        .select("seq", "side", "n", (F.col("failed") / F.col("n")).alias("err"),
                bucket_quantile(0.5, "buckets").alias("p50"), bucket_quantile(0.9, "buckets").alias("p90")))
    wide = sides.groupBy("seq").agg(*[
        F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{c}_{side}")
        for c in ("n", "err", "p50", "p90") for side in ("before", "after")])
    counts = [F.coalesce(f"n_{side}", F.lit(0)).cast("long").alias(f"n_{side}") for side in ("before", "after")]
    return releases.join(wide, "seq", "left").select(
        "seq", "model", "action", "ts", *counts, *[f"{c}_{side}" for c in ("err", "p50", "p90") for side in ("before", "after")])


def traffic_steps(samples: DataFrame, deployments: DataFrame) -> DataFrame:
    """(model, from_ts, to_ts, percent, canary_version): each stretch without a change.

    Repeated samples are dropped within each day first, so that what is ordered per model
    grows with changes and days, not with samples.
    """
    gauge = samples.filter(F.col("metric") == "canary_traffic_percent").select(
        F.try_element_at("labels", F.lit("model")).alias("model"), "ts", clean_number("value").alias("percent"))
    gauge = gauge.filter(F.col("model").isNotNull() & F.col("percent").isNotNull()).groupBy("model", "ts").agg(
        F.max("percent").alias("percent"))
    before = F.lag("percent").over(Window.partitionBy("model", utc_day("ts")).orderBy("ts"))
    gauge = gauge.withColumn("_before", before).filter(~F.col("percent").eqNullSafe(F.col("_before"))).drop("_before")
    published = deployments.filter(F.col("action") == "publish_canary").groupBy("model", "ts").agg(
        F.max_by("version", "seq").alias("canary_version"))
    order = Window.partitionBy("model").orderBy("ts")
    known = gauge.join(published, ["model", "ts"], "full").select("model", "ts", *[
        F.last(c, ignorenulls=True).over(order).alias(c) for c in ("percent", "canary_version")])
    state = F.struct("percent", "canary_version")
    changed = known.withColumn("_before", F.lag(state).over(order)).filter(~state.eqNullSafe(F.col("_before")))
    return changed.select("model", F.col("ts").alias("from_ts"), F.lead("ts").over(order).alias("to_ts"), "percent", "canary_version")


def canary_traffic_history(samples: DataFrame, deployments: DataFrame, req: DataFrame) -> DataFrame:
    """The canary's configured traffic percent over time, with the share that it really got."""
    steps = traffic_steps(samples, deployments)
    routed = req.select("model", "ts", norm_route("route").alias("route"), utc_day("ts").alias("day")).filter(
        F.col("route").isin("primary", "canary"))
    newest = routed.agg(F.max("day")).first()[0]
    first = utc_day("from_ts")
    last = F.greatest(first, F.coalesce(utc_day("to_ts"), F.lit(newest).cast("date"), first))
    daily = steps.select("model", "from_ts", "to_ts", F.explode(F.sequence(first, last)).alias("day"))
    inside = (F.col("ts") >= F.col("from_ts")) & (F.col("to_ts").isNull() | (F.col("ts") < F.col("to_ts")))
    traffic = routed.join(daily, ["model", "day"]).filter(inside).groupBy("model", "from_ts").agg(
        F.count(F.lit(1)).alias("requests"), F.avg((F.col("route") == "canary").cast("int")).alias("canary_share"))
    return steps.join(traffic, ["model", "from_ts"], "left").select(
        "model", "from_ts", "to_ts", "percent", "canary_version", F.coalesce("requests", F.lit(0)).alias("requests"), "canary_share")


def _in_force(rows: DataFrame, ts: str, intervals: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: the version whose interval holds at ``ts``; rows without one go."""
    iv = intervals.select(F.col("model").alias("_model"), "valid_from", "valid_to", F.col("version").alias(name))
    holds = (F.col("model") == F.col("_model")) & (F.col(ts) >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col(ts) < F.col("valid_to")))
    return rows.join(iv, holds).drop("_model", "valid_from", "valid_to")


def _scaler_arrays(scaler_params: DataFrame) -> DataFrame:
    return P.scaler_arrays(scaler_params.dropDuplicates(["model", "version", "feature"]), ["model", "version"])


def production_quality(spark: SparkSession, labelled: DataFrame, deployments: DataFrame, scaler_params: DataFrame,
                       layer_weights: DataFrame) -> DataFrame:
    """Per model and day, how well the primary version of the time predicts the day's labelled rows."""
    have = artefact_versions(scaler_params, layer_weights)
    intervals = deployment_intervals(deployments).filter("route = 'primary'").join(have, ["model", "version"], "left_semi")
    rows = P.usable_rows(labelled).dropDuplicates(["row_id"]).select(
        "row_id", "model", "observed_ts", "target", F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("raw"))
    served = _in_force(rows, "observed_ts", intervals, "version")
    scored = NN.score_vectors(standardised_vector(served, _scaler_arrays(scaler_params), "raw"),
                              NN.collect_bank(layer_weights, intervals), spark)
    daily = M.binary_metrics(scored.withColumn("day", utc_day("observed_ts")), ["model", "day"], "target", "probability")
    return daily.select("model", "day", "n", (F.col("tp") + F.col("fn")).alias("positives"), "auc", "accuracy")


def shadow_compare(spark: SparkSession, checked: DataFrame, deployments: DataFrame, scaler_params: DataFrame,
                   layer_weights: DataFrame) -> DataFrame:
    """How far the primary and the canary version of the time disagree on the same requests.

    ``checked`` has request_id, ts, model and the validated instances. Both versions score
    an instance in its own row, so nothing is shuffled to bring their answers together.
    """
    have = artefact_versions(scaler_params, layer_weights)
    intervals = deployment_intervals(deployments).join(have, ["model", "version"], "left_semi")
    both = checked.select("model", "ts", "instances")
    for route in ("primary", "canary"):
        both = _in_force(both, "ts", intervals.filter(F.col("route") == route), f"{route}_version")
    scored = both.select("model", "primary_version", "canary_version", F.explode("instances").alias("raw"))
    bank, arrays = NN.collect_bank(layer_weights, intervals), _scaler_arrays(scaler_params)
    for route in ("primary", "canary"):
        ready = standardised_vector(scored.withColumn("version", F.col(f"{route}_version")), arrays, "raw")
        scored = NN.score_vectors(ready, bank, spark).withColumnRenamed("probability", route).drop("version", "x")
    canary = F.when(F.col("primary_version") == F.col("canary_version"), F.col("primary")).otherwise(F.col("canary"))
    apart = F.abs(F.col("primary") - canary)
    return scored.groupBy("model", "primary_version", "canary_version").agg(
        F.count(F.lit(1)).alias("n"), F.count_if((F.col("primary") >= 0.5) != (canary >= 0.5)).alias("n_flipped"),
        F.avg(apart).alias("mean_abs_diff"), F.max(apart).alias("max_abs_diff"))


def log_inference_runs(spark: SparkSession, store: Store, raw: DataFrame) -> DataFrame:
    """Appends an inference run to the run log for each scored request that has none yet; returns all of them."""
    req = raw.filter(F.col("status") == "200").select(
        "request_id", "ts", "model", norm_route("route").alias("route"), "latency_ms", "body").dropDuplicates(["request_id"])
    scored = REQ.rows_where(REQ.with_validation(req), F.col("instances").isNotNull() & F.col("route").isNotNull(), [
        "request_id", F.md5(F.concat(F.lit("inference:"), F.col("request_id").cast("string"))).alias("run_id"), "model",
        F.col("ts").alias("start_time"), "route", F.size("instances").alias("batch_size"),
        F.col("latency_ms").alias("inference_latency_ms")])
    path = fresh_folder(spark, "inference-runs")
    scored.write.parquet(path)
    runs = spark.read.parquet(path)
    logged = store.read("tracking_runs").filter("run_name = 'inference'").select("run_id")
    latency = F.create_map(F.lit("inference_latency_ms"), F.col("inference_latency_ms"))
    store.append("tracking_runs", runs.join(logged, "run_id", "left_anti").select(
        "run_id", F.concat(F.lit("exp/"), F.col("model")).alias("experiment"), F.lit("inference").alias("run_name"), "start_time",
        F.col("start_time").alias("end_time"), F.lit("FINISHED").alias("status"),
        F.create_map(F.lit("batch_size"), F.col("batch_size").cast("string")).alias("params"),
        F.map_filter(latency, lambda k, v: v.isNotNull()).alias("metrics"),
        F.create_map(F.lit("route"), F.col("route"), F.lit("model"), F.col("model")).alias("tags")))
    return runs


# ----------------------------------------------------------------------------- table-folder entry points


def run_model_card(spark, root):
    """Every registered version with its training params, test metrics, stage history and scaler."""
    return model_card(*[read_table(spark, root, t) for t in ("stage_events", "tracking_runs", "scaler_params")])


def run_label_delay(spark, root):
    """Per model and day, how long labels take to arrive."""
    return label_delay(read_table(spark, root, "labelled_rows"), read_table(spark, root, "label_arrivals"))


def run_inference_run_latency(spark, root):
    """Latency percentiles by the run log and by the request log, side by side."""
    return inference_run_latency(read_table(spark, root, "tracking_runs"), requests(spark, root))


def run_release_impact(spark, root):
    """What each promotion and rollback changed in the day after it."""
    return release_impact(read_table(spark, root, "deployments"), requests(spark, root))


def run_canary_traffic_history(spark, root):
    """Whether routing followed each step of the canary's traffic percent."""
    return canary_traffic_history(read_table(spark, root, "metric_samples"), read_table(spark, root, "deployments"),
                                  requests(spark, root))


def run_production_quality(spark, root):
    """Daily quality of the version in production on labelled rows."""
    return production_quality(spark, *[
        read_table(spark, root, t) for t in ("labelled_rows", "deployments", "scaler_params", "layer_weights")])


def run_shadow_compare(spark, root):
    """How often primary and canary versions would decide differently on the logged requests."""
    raw = read_table(spark, root, "served_requests").select("request_id", "ts", "model", "body").dropDuplicates(["request_id"])
    return shadow_compare(spark, REQ.with_validation(raw).drop("body"), *[
        read_table(spark, root, t) for t in ("deployments", "scaler_params", "layer_weights")])


def run_log_inference_runs(spark, root, out=None):
    """Every successfully scored request as a run; appends those that the run log lacks."""
    return log_inference_runs(spark, Store(spark, root, out), read_table(spark, root, "served_requests"))
