"""Registry, run-log and release jobs over a table folder.

Jobs that change state (promotion, rollback) return their decisions and record
them by appending rows to the deployment and stage-event tables and an alert row,
in the store's output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.exprs import norm_route
from keelson.operators import backtest as B
from keelson.operators import history as H
from keelson.operators.rollout import release_rollout
from keelson.plans.serving import requests
from keelson.sources.tables import Store, fresh_folder, read_table


def run_current_stages(spark, root):
    """Current registry stage of every model version and whether it is the latest in that stage."""
    return H.current_stages(read_table(spark, root, "stage_events"))


def run_stage_durations(spark, root):
    """Every stay of every model version in a registry stage, with its length."""
    return H.stage_durations(read_table(spark, root, "stage_events"))


def run_stage_metrics(spark, root):
    """Test AUC and accuracy of each model's latest Production and Staging versions."""
    return H.stage_metrics(read_table(spark, root, "stage_events"), read_table(spark, root, "tracking_runs"))


def run_next_version(spark, root):
    """The version number the next trained model of each model is published under."""
    return H.next_version(read_table(spark, root, "stage_events"), read_table(spark, root, "deployments"))


def run_recent_runs(spark, root):
    """The latest 50 runs of each experiment."""
    return H.recent_runs(read_table(spark, root, "tracking_runs"))


def run_compare_runs(spark, root):
    """Params and metrics of consecutive finished training runs side by side."""
    return H.compare_runs(read_table(spark, root, "tracking_runs"))


def run_release_history(spark, root):
    """Every promotion and rollback with the AUC it brought and the one it replaced."""
    return H.release_history(
        read_table(spark, root, "deployments"), read_table(spark, root, "stage_events"),
        read_table(spark, root, "tracking_runs"),
    )


def run_release_policy_backtest(spark, root):
    """What the release rules would have decided over the logged traffic, each release changing what later hours judge."""
    raw = read_table(spark, root, "served_requests")
    return B.release_backtest(
        B.gate_history(requests(spark, root)), read_table(spark, root, "deployments"),
        H.version_aucs(read_table(spark, root, "stage_events"), read_table(spark, root, "tracking_runs")),
        raw.groupBy("model").agg(F.min("ts").alias("since")),
    )


def run_model_overview(spark, root):
    """One row per model: registry and deployed versions and traffic summary."""
    return H.model_overview(
        read_table(spark, root, "stage_events"), read_table(spark, root, "deployments"),
        requests(spark, root, ["request_id", "model", "status", "latency_ms"]),
    )


def run_alert_events(spark, root):
    """One notification row per detected drift, promotion and rollback."""
    return H.alert_events(read_table(spark, root, "tracking_runs"), read_table(spark, root, "deployments"))


def run_release_rollout(spark, root):
    """Where every staged canary rollout ended."""
    return release_rollout(read_table(spark, root, "rollout_ticks"))


# ----------------------------------------------------------------------------- state changes


def _next_seq(*tables: DataFrame) -> int:
    best = 0
    for t in tables:
        m = t.agg(F.max("seq")).first()[0]
        best = max(best, int(m or 0))
    return best + 1


def _with_seq(rows: DataFrame, start: int, order: list[str]) -> DataFrame:
    """Numbers a small decision table from ``start`` in a fixed order."""
    w = Window.orderBy(*order)
    return rows.withColumn("seq", (F.row_number().over(w) - 1 + F.lit(start)).cast("long"))


def record_promotions(store: Store, plan: DataFrame, now=None) -> None:
    """Appends the promote deployment rows, the stage events and the alert rows of a promotion plan."""
    spark = store.spark
    now = now if now is not None else F.current_timestamp()
    ok = plan.filter(F.col("status") == "ok")
    deps, stages = store.read("deployments"), store.read("stage_events")
    seq = _next_seq(deps, stages)
    source = deps.filter(norm_route("route") == "canary").groupBy("model", F.col("version").alias("canary_version")).agg(
        F.max_by("source_version", "seq").alias("source_version")
    )
    promote = _with_seq(ok, seq, ["model"]).join(source, ["model", "canary_version"], "left").select(
        "seq", now.alias("ts"), "model", F.lit("primary").alias("route"), F.col("publish_as").alias("version"),
        "source_version", "last_good_version", F.lit("promote").alias("action"),
    )
    store.append("deployments", promote)
    current = H.current_stages(stages).filter(F.col("stage") == "Production").select(
        "model", F.col("version").alias("_old"), F.col("run_id").alias("_old_run")
    )
    run_of = stages.groupBy("model", "version").agg(F.max_by("run_id", "seq").alias("run_id"))
    moves = ok.join(current, "model", "left").join(
        run_of.withColumnRenamed("version", "registry_version"), ["model", "registry_version"], "left"
    )
    archived = moves.filter(F.col("_old").isNotNull() & (F.col("_old") != F.col("registry_version"))).select(
        "model", F.col("_old").alias("version"), F.col("_old_run").alias("run_id"), F.lit("Archived").alias("stage"),
        F.lit(0).alias("_o"),
    )
    produced = moves.filter(F.col("registry_version").isNotNull()).select(
        "model", F.col("registry_version").alias("version"), "run_id", F.lit("Production").alias("stage"), F.lit(1).alias("_o"),
    )
    events = _with_seq(archived.unionByName(produced), seq + 100_000, ["model", "_o"]).select(
        "seq", now.alias("ts"), "model", "version", "run_id", "stage"
    )
    store.append("stage_events", events)
    alerts = H.alert_events(
        spark.createDataFrame([], store.read("tracking_runs").schema), promote
    )
    alerts.write.mode("append").parquet(store.appended_path("alerts"))


def run_promote_canary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per model, the promotion decision; appends the promote, stage and alert rows."""
    store = Store(spark, root, out)
    path = fresh_folder(spark, "promotion-plan")
    H.promotion_plan(store.read("deployments"), store.read("stage_events")).write.parquet(path)
    plan = spark.read.parquet(path)
    record_promotions(store, plan)
    return plan


def record_rollbacks(store: Store, plan: DataFrame, now=None) -> None:
    now = now if now is not None else F.current_timestamp()
    ok = plan.filter(F.col("status") == "ok")
    deps = store.read("deployments")
    seq = _next_seq(deps, store.read("stage_events"))
    source = deps.filter(F.lower(F.trim("route")) == "primary").groupBy("model", "version").agg(
        F.max_by("source_version", "seq").alias("source_version")
    )
    rows = _with_seq(ok, seq, ["model"]).join(
        source.withColumnRenamed("version", "target_version"), ["model", "target_version"], "left"
    ).select(
        "seq", now.alias("ts"), "model", F.lit("primary").alias("route"), F.col("new_version").alias("version"),
        "source_version", F.lit(None).cast("int").alias("last_good_version"), F.lit("rollback").alias("action"),
    )
    store.append("deployments", rows)
    alerts = H.alert_events(store.spark.createDataFrame([], store.read("tracking_runs").schema), rows)
    alerts.write.mode("append").parquet(store.appended_path("alerts"))


def run_rollback_to_previous(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per model, the rollback decision; appends the rollback and alert rows."""
    store = Store(spark, root, out)
    path = fresh_folder(spark, "rollback-plan")
    H.rollback_plan(store.read("deployments")).write.parquet(path)
    plan = spark.read.parquet(path)
    record_rollbacks(store, plan)
    return plan


# ----------------------------------------------------------------------------- reference SQL
# NaN is recognised through its text form: DuckDB may fold isnan() to false from
# Parquet statistics, which do not record NaN.
# DuckDB SQL over the same tables, stating what each job returns.

_STAGE_SQL = """CASE lower(trim(stage)) WHEN 'none' THEN 'None' WHEN 'staging' THEN 'Staging'
                 WHEN 'production' THEN 'Production' WHEN 'archived' THEN 'Archived' END"""

CURRENT_STAGES_SQL = f"""
WITH cur AS (
    SELECT model, version, arg_max({_STAGE_SQL}, seq) AS stage, arg_max(ts, seq) AS stage_ts,
           arg_max(run_id, seq) AS run_id
    FROM stage_events GROUP BY model, version
)
SELECT model, version, stage, stage_ts, run_id,
       version = max(version) OVER (PARTITION BY model, stage) AS is_latest
FROM cur
"""

STAGE_DURATIONS_SQL = f"""
WITH e AS (
    SELECT model, version, seq, ts, {_STAGE_SQL} AS stage FROM stage_events
),
m AS (
    SELECT *, CASE WHEN lag(stage) OVER w IS DISTINCT FROM stage THEN 1 ELSE 0 END AS new_stay
    FROM e WINDOW w AS (PARTITION BY model, version ORDER BY seq)
),
n AS (
    SELECT *, sum(new_stay) OVER (PARTITION BY model, version ORDER BY seq) AS stay_no FROM m
),
s AS (
    SELECT model, version, stay_no, arg_min(stage, seq) AS stage, arg_min(ts, seq) AS entered_ts
    FROM n GROUP BY ALL
)
SELECT model, version, stay_no::INTEGER AS stay_no, stage, entered_ts,
       lead(entered_ts) OVER (PARTITION BY model, version ORDER BY stay_no) AS left_ts,
       (epoch_us(lead(entered_ts) OVER (PARTITION BY model, version ORDER BY stay_no)) - epoch_us(entered_ts)) / 1e6 AS seconds
FROM s
"""

STAGE_METRICS_SQL = f"""
WITH cur AS (
    SELECT model, version, arg_max({_STAGE_SQL}, seq) AS stage, arg_max(run_id, seq) AS run_id
    FROM stage_events GROUP BY model, version
),
top AS (
    SELECT model, stage, max(version) AS version, arg_max(run_id, version) AS run_id
    FROM cur WHERE stage IN ('Production', 'Staging') GROUP BY model, stage
)
SELECT t.model, t.stage, t.version, t.run_id,
       CASE WHEN (lower(r.metrics['test_auc']::VARCHAR) LIKE '%nan%') THEN NULL ELSE r.metrics['test_auc'] END AS test_auc,
       CASE WHEN (lower(r.metrics['test_acc']::VARCHAR) LIKE '%nan%') THEN NULL ELSE r.metrics['test_acc'] END AS test_acc
FROM top t LEFT JOIN tracking_runs r USING (run_id)
"""

NEXT_VERSION_SQL = """
SELECT m.model, (coalesce(max(d.version), 0) + 1)::INTEGER AS next_version
FROM (SELECT DISTINCT model FROM stage_events) m
LEFT JOIN deployments d ON d.model = m.model AND lower(trim(d.route)) = 'canary'
GROUP BY m.model
"""

RECENT_RUNS_SQL = """
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id ASC) AS rank
    FROM tracking_runs
)
SELECT experiment, rank::INTEGER AS rank, run_id, run_name, start_time, end_time, status,
       params['hidden_units'] AS hidden_units, metrics['test_auc'] AS test_auc, metrics['test_acc'] AS test_acc
FROM r WHERE rank <= 50
"""

RELEASE_HISTORY_SQL = """
WITH rel AS (SELECT * FROM deployments WHERE action IN ('promote', 'rollback')),
run_of AS (SELECT model, version, arg_max(run_id, seq) AS run_id FROM stage_events GROUP BY model, version),
j AS (
    SELECT rel.seq, rel.model, rel.action, rel.ts, rel.version, rel.source_version,
           CASE WHEN (lower(t.metrics['test_auc']::VARCHAR) LIKE '%nan%') THEN NULL ELSE t.metrics['test_auc'] END AS test_auc
    FROM rel
    LEFT JOIN run_of o ON o.model = rel.model AND o.version = rel.source_version
    LEFT JOIN tracking_runs t ON t.run_id = o.run_id
)
SELECT seq, model, action, ts, version, source_version, test_auc,
       lag(source_version) OVER (PARTITION BY model ORDER BY seq) AS previous_source,
       lag(test_auc) OVER (PARTITION BY model ORDER BY seq) AS previous_auc,
       test_auc - lag(test_auc) OVER (PARTITION BY model ORDER BY seq) AS auc_delta
FROM j
"""

MODEL_OVERVIEW_SQL = f"""
WITH cur AS (
    SELECT model, version, arg_max({_STAGE_SQL}, seq) AS stage FROM stage_events GROUP BY model, version
),
reg AS (
    SELECT model, max(version) FILTER (stage = 'Production') AS production_version,
           max(version) FILTER (stage = 'Staging') AS staging_version
    FROM cur GROUP BY model
),
dep AS (
    SELECT model, arg_max(version, seq) FILTER (lower(trim(route)) = 'primary') AS primary_version,
           arg_max(version, seq) FILTER (lower(trim(route)) = 'canary') AS canary_version
    FROM deployments GROUP BY model
),
req AS (
    SELECT model, count(*) AS requests, count(*) FILTER (status <> '200') AS errors,
           avg(latency_ms) FILTER (status = '200') AS mean_latency_ms
    FROM (SELECT DISTINCT request_id, model, status, latency_ms FROM served_requests) GROUP BY model
)
SELECT m.model, production_version, staging_version, primary_version, canary_version,
       coalesce(requests, 0) AS requests, coalesce(errors, 0) AS errors,
       errors / requests AS error_share, mean_latency_ms
FROM (SELECT DISTINCT model FROM stage_events) m
LEFT JOIN reg USING (model) LEFT JOIN dep USING (model) LEFT JOIN req USING (model)
"""

ROLLBACK_TO_PREVIOUS_SQL = """
WITH p AS (
    SELECT model, list_sort(list(DISTINCT version), 'DESC') AS versions
    FROM deployments WHERE lower(trim(route)) = 'primary' GROUP BY model
),
rec AS (SELECT model, arg_max(last_good_version, seq) AS recorded FROM deployments WHERE action = 'promote' GROUP BY model),
j AS (
    SELECT p.model, versions, recorded,
           coalesce(recorded, CASE WHEN len(versions) >= 2 THEN versions[2] END) AS target
    FROM p LEFT JOIN rec USING (model)
),
s AS (
    SELECT *, CASE WHEN recorded IS NULL AND len(versions) < 2 THEN 'too_few_versions'
                   WHEN NOT list_contains(versions, target) THEN 'target_missing' ELSE 'ok' END AS status
    FROM j
)
SELECT model, status, CASE WHEN status = 'ok' THEN target END::INTEGER AS target_version,
       CASE WHEN status = 'ok' THEN versions[1] + 1 END::INTEGER AS new_version
FROM s
"""

PROMOTE_CANARY_SQL = """
WITH d AS (SELECT *, lower(trim(route)) AS r FROM deployments),
per AS (
    SELECT model, max(version) FILTER (r = 'canary') AS canary_version, max(version) FILTER (r = 'primary') AS max_prod,
           list(DISTINCT version) FILTER (r = 'primary') AS prod
    FROM d GROUP BY model
),
reg AS (SELECT model, max(version) AS registry_version FROM stage_events GROUP BY model)
SELECT model, CASE WHEN canary_version IS NULL THEN 'no_canary' ELSE 'ok' END AS status,
       canary_version::INTEGER AS canary_version,
       CASE WHEN canary_version IS NULL THEN NULL
            WHEN list_contains(coalesce(prod, []), canary_version) THEN max_prod + 1 ELSE canary_version END::INTEGER AS publish_as,
       CASE WHEN canary_version IS NULL THEN NULL ELSE max_prod END::INTEGER AS last_good_version,
       CASE WHEN canary_version IS NULL THEN NULL ELSE registry_version END::INTEGER AS registry_version
FROM per LEFT JOIN reg USING (model)
"""

COMPARE_RUNS_SQL = """
WITH f AS (
    SELECT *, lead(run_id) OVER w AS run_b, lead(params) OVER w AS pb, lead(metrics) OVER w AS mb
    FROM tracking_runs WHERE status = 'FINISHED' AND run_name = 'keras_tabular'
    WINDOW w AS (PARTITION BY experiment ORDER BY start_time, run_id)
),
pairs AS (SELECT run_id AS run_a, run_b, params AS pa, pb, metrics AS ma, mb FROM f WHERE run_b IS NOT NULL),
p AS (
    SELECT run_a, run_b, 'param' AS kind, name, pa[name] AS param_a, pb[name] AS param_b,
           NULL::DOUBLE AS metric_a, NULL::DOUBLE AS metric_b
    FROM (SELECT *, unnest(list_distinct(list_concat(map_keys(pa), map_keys(pb)))) AS name FROM pairs)
),
m AS (
    SELECT run_a, run_b, 'metric' AS kind, name, NULL::VARCHAR AS param_a, NULL::VARCHAR AS param_b,
           ma[name] AS metric_a, mb[name] AS metric_b
    FROM (SELECT *, unnest(list_distinct(list_concat(map_keys(ma), map_keys(mb)))) AS name FROM pairs)
)
SELECT *, param_a IS DISTINCT FROM param_b AS differs FROM p
UNION ALL
SELECT *, (metric_a IS DISTINCT FROM metric_b)
          AND NOT (lower(metric_a::VARCHAR) LIKE '%nan%' AND lower(metric_b::VARCHAR) LIKE '%nan%') AS differs FROM m
"""

RELEASE_ROLLOUT_SQL = """
WITH RECURSIVE
t AS (
    SELECT rollout_id, ts, model, version, promote_ok, coalesce(stable, false) AS stable, approved,
           row_number() OVER (PARTITION BY rollout_id ORDER BY ts) AS k
    FROM (SELECT DISTINCT rollout_id, ts, model, version, promote_ok, stable, approved FROM rollout_ticks)
),
walk(rollout_id, step, start_k, state, decided_k) AS (
    SELECT rollout_id, 0, 1, CASE WHEN promote_ok THEN 'go' ELSE 'blocked' END, CASE WHEN promote_ok THEN NULL ELSE 1 END
    FROM t WHERE k = 1
    UNION ALL
    SELECT w.rollout_id,
           CASE WHEN n.m IS NOT NULL THEN w.step + 1 ELSE w.step END,
           CASE WHEN n.m IS NOT NULL THEN n.m + 1 ELSE w.start_k END,
           CASE WHEN n.m IS NOT NULL THEN 'go' WHEN n.o IS NOT NULL THEN 'timed_out' ELSE 'in_progress' END,
           CASE WHEN n.m IS NULL THEN n.o END
    FROM walk w, LATERAL (
        SELECT min(t2.k) FILTER (t2.stable AND t2.ts <= s.ts + INTERVAL 30 MINUTE) AS m,
               min(t2.k) FILTER (t2.ts > s.ts + INTERVAL 30 MINUTE) AS o
        FROM t s JOIN t t2 ON t2.rollout_id = s.rollout_id AND t2.k >= s.k
        WHERE s.rollout_id = w.rollout_id AND s.k = w.start_k
    ) n
    WHERE w.state = 'go' AND w.step < 4
),
last AS (
    SELECT * FROM walk
    QUALIFY row_number() OVER (PARTITION BY rollout_id ORDER BY step DESC, (state = 'go') ASC) = 1
),
res AS (
    SELECT l.rollout_id, l.step,
           CASE WHEN l.state = 'go' AND l.step = 4 THEN
                    CASE WHEN a.k IS NULL THEN 'in_progress' WHEN a.approved THEN 'approved' ELSE 'rejected' END
                WHEN l.state = 'go' THEN 'in_progress' ELSE l.state END AS state,
           CASE WHEN l.state = 'go' AND l.step = 4 THEN a.ts ELSE d.ts END AS decided_ts
    FROM last l
    LEFT JOIN t a ON a.rollout_id = l.rollout_id AND a.k = l.start_k
    LEFT JOIN t d ON d.rollout_id = l.rollout_id AND d.k = l.decided_k
)
SELECT r.rollout_id, f.model, f.version, r.state, [0, 10, 25, 50, 100][r.step + 1]::INTEGER AS percent, r.decided_ts
FROM res r JOIN t f ON f.rollout_id = r.rollout_id AND f.k = 1
"""
