"""Model registry, run log and deployment history queries.

These tables grow by one row per training run, stage change or release, so they
are small next to request and feature data; the queries are set-based joins,
rankings and top-k over the history of every model at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.exprs import norm_route, norm_stage, seconds_between


def _metric(metrics: str, key: str):
    """A run metric, NULL when the key is absent or the value is NaN."""
    v = F.try_element_at(F.col(metrics), F.lit(key))
    return F.when(~F.isnan(v), v)


# ----------------------------------------------------------------------------- registry


def current_stages(stage_events: DataFrame) -> DataFrame:
    """Current stage of every (model, version) and whether it is the highest version in that stage."""
    cur = stage_events.groupBy("model", "version").agg(
        F.max_by(F.struct("stage", "ts", "run_id"), "seq").alias("_e")
    ).select("model", "version", norm_stage("_e.stage").alias("stage"), F.col("_e.ts").alias("stage_ts"),
             F.col("_e.run_id").alias("run_id"))
    top = Window.partitionBy("model", "stage")
    return cur.withColumn("is_latest", F.col("version") == F.max("version").over(top))


def stage_durations(stage_events: DataFrame) -> DataFrame:
    """Stays of each version in each stage: consecutive events with the same stage form one stay."""
    e = stage_events.select("model", "version", "seq", "ts", norm_stage("stage").alias("stage"))
    w = Window.partitionBy("model", "version").orderBy("seq")
    e = e.withColumn("_new", F.coalesce(F.lag("stage").over(w) != F.col("stage"), F.lit(True)))
    e = e.withColumn("stay_no", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    stays = e.groupBy("model", "version", "stay_no").agg(
        F.min_by("stage", "seq").alias("stage"), F.min_by("ts", "seq").alias("entered_ts")
    )
    ws = Window.partitionBy("model", "version").orderBy("stay_no")
    return stays.withColumn("left_ts", F.lead("entered_ts").over(ws)).select(
        "model", "version", F.col("stay_no").cast("int"), "stage", "entered_ts", "left_ts",
        seconds_between("left_ts", "entered_ts").alias("seconds"),
    )


def stage_metrics(stage_events: DataFrame, runs: DataFrame) -> DataFrame:
    """Test AUC and accuracy of the latest Production and latest Staging version of each model."""
    cur = current_stages(stage_events).filter(F.col("stage").isin("Production", "Staging"))
    top = cur.groupBy("model", "stage").agg(F.max_by(F.struct("version", "run_id"), "version").alias("_v"))
    r = runs.select("run_id", _metric("metrics", "test_auc").alias("test_auc"), _metric("metrics", "test_acc").alias("test_acc"))
    return top.select("model", "stage", F.col("_v.version").alias("version"), F.col("_v.run_id").alias("run_id")).join(
        r, "run_id", "left"
    ).select("model", "stage", "version", "run_id", "test_auc", "test_acc")


def stage_aucs(stage_events: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per model: test AUC of its Production and Staging versions."""
    m = stage_metrics(stage_events, runs)
    return m.groupBy("model").agg(
        F.max(F.when(F.col("stage") == "Production", F.col("test_auc"))).alias("auc_prod"),
        F.max(F.when(F.col("stage") == "Staging", F.col("test_auc"))).alias("auc_canary"),
    )


def next_version(stage_events: DataFrame, deployments: DataFrame) -> DataFrame:
    """1 + the highest version published on the canary route, or 1, for every registered model."""
    return next_version_of(stage_events.select("model").distinct(), deployments)


def next_version_of(models: DataFrame, deployments: DataFrame) -> DataFrame:
    """The same for the models listed in ``models``, registered or not."""
    canary = deployments.filter(norm_route("route") == "canary").groupBy("model").agg(F.max("version").alias("_m"))
    return models.join(canary, "model", "left").select(
        "model", (F.coalesce("_m", F.lit(0)) + 1).cast("int").alias("next_version")
    )


# ----------------------------------------------------------------------------- runs


def recent_runs(runs: DataFrame, k: int = 50) -> DataFrame:
    """The latest ``k`` runs of each experiment (top-k per group, limited before the shuffle)."""
    w = Window.partitionBy("experiment").orderBy(F.col("start_time").desc(), F.col("run_id").asc())
    ranked = runs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "experiment", F.col("rank").cast("int"), "run_id", "run_name", "start_time", "end_time", "status",
        F.try_element_at("params", F.lit("hidden_units")).alias("hidden_units"),
        F.try_element_at("metrics", F.lit("test_auc")).alias("test_auc"),
        F.try_element_at("metrics", F.lit("test_acc")).alias("test_acc"),
    )


def compare_runs(runs: DataFrame) -> DataFrame:
    """Each finished training run next to the following one of its experiment, key by key."""
    fin = runs.filter((F.col("status") == "FINISHED") & (F.col("run_name") == "keras_tabular"))
    w = Window.partitionBy("experiment").orderBy("start_time", "run_id")
    pairs = fin.select(
        F.col("run_id").alias("run_a"), F.col("params").alias("pa"), F.col("metrics").alias("ma"),
        F.lead("run_id").over(w).alias("run_b"), F.lead("params").over(w).alias("pb"),
        F.lead("metrics").over(w).alias("mb"),
    ).filter(F.col("run_b").isNotNull())
    params = pairs.select(
        "run_a", "run_b", F.lit("param").alias("kind"), "pa", "pb",
        F.explode(F.array_union(F.map_keys("pa"), F.map_keys("pb"))).alias("name"),
    ).select(
        "run_a", "run_b", "kind", "name",
        F.try_element_at("pa", F.col("name")).alias("param_a"), F.try_element_at("pb", F.col("name")).alias("param_b"),
        F.lit(None).cast("double").alias("metric_a"), F.lit(None).cast("double").alias("metric_b"),
    )
    metrics = pairs.select(
        "run_a", "run_b", F.lit("metric").alias("kind"), "ma", "mb",
        F.explode(F.array_union(F.map_keys("ma"), F.map_keys("mb"))).alias("name"),
    ).select(
        "run_a", "run_b", "kind", "name", F.lit(None).cast("string").alias("param_a"),
        F.lit(None).cast("string").alias("param_b"),
        F.try_element_at("ma", F.col("name")).alias("metric_a"), F.try_element_at("mb", F.col("name")).alias("metric_b"),
    )
    both = params.unionByName(metrics)
    same = F.when(F.col("kind") == "param", F.col("param_a").eqNullSafe(F.col("param_b"))).otherwise(
        F.col("metric_a").eqNullSafe(F.col("metric_b"))
    )
    return both.withColumn("differs", ~same)


# ----------------------------------------------------------------------------- deployments


def version_aucs(stage_events: DataFrame, runs: DataFrame) -> DataFrame:
    """(model, version, test_auc) of every registered version, from the run behind its last stage event."""
    run_of = stage_events.groupBy("model", "version").agg(F.max_by("run_id", "seq").alias("run_id"))
    auc = runs.select("run_id", _metric("metrics", "test_auc").alias("test_auc"))
    return run_of.join(auc, "run_id", "left").drop("run_id")


def release_history(deployments: DataFrame, stage_events: DataFrame, runs: DataFrame) -> DataFrame:
    rel = deployments.filter(F.col("action").isin("promote", "rollback"))
    aucs = version_aucs(stage_events, runs).withColumnRenamed("version", "source_version")
    j = rel.join(aucs, ["model", "source_version"], "left")
    w = Window.partitionBy("model").orderBy("seq")
    return j.select(
        "seq", "model", "action", "ts", "version", "source_version", "test_auc",
        F.lag("source_version").over(w).alias("previous_source"), F.lag("test_auc").over(w).alias("previous_auc"),
    ).withColumn("auc_delta", F.col("test_auc") - F.col("previous_auc"))


def model_overview(stage_events: DataFrame, deployments: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per model: registry versions, deployed versions per route and traffic summary.

    ``requests`` is the de-duplicated request log.
    """
    cur = current_stages(stage_events)
    reg = cur.groupBy("model").agg(
        F.max(F.when(F.col("stage") == "Production", F.col("version"))).alias("production_version"),
        F.max(F.when(F.col("stage") == "Staging", F.col("version"))).alias("staging_version"),
    )
    d = deployments.withColumn("_route", norm_route("route")).groupBy("model").agg(
        F.max_by(F.when(F.col("_route") == "primary", F.col("version")), F.when(F.col("_route") == "primary", F.col("seq"))).alias("primary_version"),
        F.max_by(F.when(F.col("_route") == "canary", F.col("version")), F.when(F.col("_route") == "canary", F.col("seq"))).alias("canary_version"),
    )
    t = requests.groupBy("model").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != "200").alias("errors"),
        F.avg(F.when(F.col("status") == "200", F.col("latency_ms"))).alias("mean_latency_ms"),
    )
    models = stage_events.select("model").distinct()
    return models.join(reg, "model", "left").join(d, "model", "left").join(t, "model", "left").select(
        "model", F.col("production_version").cast("int"), F.col("staging_version").cast("int"),
        F.col("primary_version").cast("int"), F.col("canary_version").cast("int"),
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        F.try_divide(F.col("errors"), F.col("requests")).alias("error_share"), "mean_latency_ms",
    )


def promotion_plan(deployments: DataFrame, stage_events: DataFrame) -> DataFrame:
    """The canary version to promote, the number it is published under and the last good version."""
    r = norm_route("route")
    per = deployments.groupBy("model").agg(
        F.max(F.when(r == "canary", F.col("version"))).alias("canary_version"),
        F.max(F.when(r == "primary", F.col("version"))).alias("_max_prod"),
        F.collect_set(F.when(r == "primary", F.col("version"))).alias("_prod"),
    )
    reg = stage_events.groupBy("model").agg(F.max("version").alias("registry_version"))
    has = F.array_contains("_prod", F.col("canary_version"))
    ok = F.col("canary_version").isNotNull()
    return per.join(reg, "model", "left").select(
        "model",
        F.when(ok, F.lit("ok")).otherwise(F.lit("no_canary")).alias("status"),
        F.col("canary_version").cast("int"),
        F.when(ok, F.when(has, F.col("_max_prod") + 1).otherwise(F.col("canary_version"))).cast("int").alias("publish_as"),
        F.when(ok, F.col("_max_prod")).cast("int").alias("last_good_version"),
        F.when(ok, F.col("registry_version")).cast("int").alias("registry_version"),
    )


def rollback_plan(deployments: DataFrame) -> DataFrame:
    """The production version to restore and its new number, with an error status per model."""
    r = norm_route("route")
    prim = deployments.filter(r == "primary").groupBy("model").agg(
        F.array_sort(F.collect_set("version"), lambda a, b: F.when(a > b, -1).when(a < b, 1).otherwise(0)).alias("_p")
    )
    rec = deployments.filter(F.col("action") == "promote").groupBy("model").agg(
        F.max_by("last_good_version", "seq").alias("_recorded")
    )
    j = prim.join(rec, "model", "left")
    n = F.size("_p")
    target = F.coalesce(F.col("_recorded"), F.when(n >= 2, F.element_at("_p", 2)))
    status = (
        F.when(F.col("_recorded").isNull() & (n < 2), F.lit("too_few_versions"))
        .when(~F.array_contains("_p", target), F.lit("target_missing"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return j.select(
        "model", status.alias("status"), F.when(ok, target).cast("int").alias("target_version"),
        F.when(ok, F.element_at("_p", 1) + 1).cast("int").alias("new_version"),
    )


def alert_events(runs: DataFrame, deployments: DataFrame) -> DataFrame:
    """One notification row per detected drift, promotion and rollback."""
    drift = runs.filter(
        (F.col("run_name") == "drift_check") & (F.try_element_at("tags", F.lit("drift_detected")) == "True")
    ).select(
        F.col("run_id").alias("source_id"), F.col("start_time").alias("ts"),
        F.try_element_at("tags", F.lit("model")).alias("model"), F.lit("Drift detected").alias("title"),
        F.lit("Retraining triggered due to drift").alias("text"),
        F.to_json(F.struct(
            F.try_element_at("metrics", F.lit("ks_mean")).alias("ks_mean"),
            F.try_element_at("metrics", F.lit("psi_mean")).alias("psi_mean"),
        )).alias("details"),
    )
    dep = deployments.filter(F.col("action").isin("promote", "rollback")).select(
        F.col("seq").cast("string").alias("source_id"), "ts", "model",
        F.when(F.col("action") == "promote", F.lit("Promotion complete")).otherwise(F.lit("Rollback applied")).alias("title"),
        F.when(F.col("action") == "promote", F.lit("Canary promoted to production")).otherwise(
            F.lit("Primary rolled back to previous version")).alias("text"),
        F.to_json(F.struct("version", "source_version", "last_good_version"), {"ignoreNullFields": "false"}).alias("details"),
    )
    return drift.unionByName(dep)
