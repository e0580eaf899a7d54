"""Serving telemetry and release-gate jobs over a table folder.

Every job reads the raw request log, keeps one row per request (copies are
identical) with the route trimmed and lower-cased, and aggregates per model,
route and window.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keelson.functions.exprs import utc_day
from keelson.operators import history as H
from keelson.operators import release as R
from keelson.operators import telemetry as T
from keelson.sources.tables import fresh_folder, read_table, same_days

TELEMETRY_COLUMNS = ["request_id", "ts", "logged_ts", "model", "route", "status", "latency_ms"]


def requests(spark: SparkSession, root: str, columns=TELEMETRY_COLUMNS) -> DataFrame:
    return T.distinct_requests(read_table(spark, root, "served_requests"), columns)


def run_request_counts(spark, root):
    """Requests per model, route, status and hour, with running totals."""
    return T.request_counts(requests(spark, root)).select(
        "model", "route", "status", "window_start", "n", "cumulative"
    )


def run_latency_histogram(spark, root):
    """Cumulative latency buckets, sum and count per model, route and hour."""
    return T.latency_histogram(requests(spark, root))


def run_request_rate(spark, root):
    """Requests per second per model, route and status over sliding five-minute windows."""
    return T.request_rate(requests(spark, root)).select("model", "route", "status", "window_start", "n", "rate")


def run_latency_quantiles(spark, root):
    """Bucket-interpolated p50 and p90 latency per model, route and five minutes."""
    return T.latency_quantiles(requests(spark, root))


def run_error_rate(spark, root):
    """Share of non-200 requests per model, route and five minutes."""
    return T.error_rate(requests(spark, root))


def run_traffic_split(spark, root):
    """Successful requests per second per route and the canary share, per model and minute."""
    return T.traffic_split(requests(spark, root))


def run_log_lateness(spark, root):
    """How late request rows reach the log, per model and hour."""
    return T.log_lateness(requests(spark, root))


def run_approx_latency_quantiles(spark, root):
    """Sketch p50, p90 and p99 latency per model, route and day."""
    return T.approx_latency_quantiles(requests(spark, root))


def run_assign_routes(spark, root):
    """The route a seeded id hash assigns to every request (25% canary)."""
    return T.assign_routes(read_table(spark, root, "served_requests"))


def run_counter_rate(spark, root):
    """Rates from scraped request counters per series and five minutes, across resets."""
    return T.counter_rate(read_table(spark, root, "metric_samples"))


def run_scraped_latency_quantile(spark, root):
    """p50 and p90 latency from scraped histogram buckets per model, route and five minutes."""
    return T.scraped_latency_quantile(read_table(spark, root, "metric_samples"))


def run_gauge_latest(spark, root):
    """Last non-NaN value of every model gauge series."""
    return T.gauge_latest(read_table(spark, root, "metric_samples"))


def stage_aucs(spark, root):
    return H.stage_aucs(read_table(spark, root, "stage_events"), read_table(spark, root, "tracking_runs"))


def run_promotion_gate(spark, root):
    """The four canary promotion criteria and the decision per model and five minutes."""
    return R.promotion_gate(requests(spark, root), stage_aucs(spark, root))


def run_rollback_gate(spark, root):
    """Whether the primary is slow against the canary or failing, per model and five minutes."""
    return R.rollback_gate(requests(spark, root))


def run_stability_gate(spark, root):
    """Whether the canary is stable enough to continue, per model and sliding fifteen minutes."""
    return R.stability_gate(requests(spark, root))


# ----------------------------------------------------------------------------- clean request log


def merge_clean_log(spark: SparkSession, clean: DataFrame, target: str) -> DataFrame:
    """Merges clean request rows into a table partitioned by UTC day, keyed on request_id.

    Rows whose request_id is already in the table are skipped, so rerunning on
    overlapping input adds nothing. The anti-join is on (day, request_id): a
    request's day never changes, so only the days being merged are read.
    Returns the rows that were added.
    """
    work = fresh_folder(spark, "clean-requests")
    clean.withColumn("day", utc_day("ts")).write.parquet(work)
    new = spark.read.parquet(work)
    if _has_table(spark, target):
        existing = same_days(spark.read.parquet(target), new).select("day", "request_id")
        new = new.join(existing, ["day", "request_id"], "left_anti")
    new.write.mode("append").partitionBy("day").parquet(target)
    return new


def _has_table(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_dedupe_request_log(spark, root, target: str | None = None):
    """Cleans the log, merges it into the clean table and returns the clean rows of this input."""
    clean = T.clean_request_log(read_table(spark, root, "served_requests"))
    target = target or os.path.join(fresh_folder(spark, "clean-requests"), "clean_requests")
    merge_clean_log(spark, clean, target)
    ids = clean.select("request_id")
    return spark.read.parquet(target).join(ids, "request_id", "left_semi").select(
        "request_id", "ts", "logged_ts", "model", "route", "status", "latency_ms", "batch_size", "accepted",
        "lateness_s",
    )


# ----------------------------------------------------------------------------- reference SQL
# NaN is recognised through its text form: DuckDB may fold isnan() to false from
# Parquet statistics, which do not record NaN.
# DuckDB SQL over the same tables (registered as views under their names). Each states
# what its job returns, as an independent check of the Spark plan.

_DISTINCT_REQUESTS = """
    requests AS (
        SELECT DISTINCT request_id, ts, logged_ts, model, lower(trim(route)) AS route, status, latency_ms, batch_size
        FROM served_requests
    )"""


def _window_start(seconds: int, col: str = "ts") -> str:
    us = seconds * 1_000_000
    return f"to_timestamp((epoch_us({col}) - epoch_us({col}) % {us}) / 1000000)"


REQUEST_COUNTS_SQL = f"""
WITH {_DISTINCT_REQUESTS},
counts AS (
    SELECT model, route, status, {_window_start(3600)} AS window_start, count(*) AS n
    FROM requests GROUP BY ALL
)
SELECT model, route, status, window_start, n,
       sum(n) OVER (PARTITION BY model, route, status ORDER BY window_start) AS cumulative
FROM counts
"""

LATENCY_HISTOGRAM_SQL = f"""
WITH {_DISTINCT_REQUESTS}
SELECT model, route, {_window_start(3600)} AS window_start,
       [count(*) FILTER (latency_ms <= 5), count(*) FILTER (latency_ms <= 10), count(*) FILTER (latency_ms <= 25),
        count(*) FILTER (latency_ms <= 50), count(*) FILTER (latency_ms <= 100), count(*) FILTER (latency_ms <= 200),
        count(*) FILTER (latency_ms <= 500), count(*) FILTER (latency_ms <= 1000), count(*)] AS buckets,
       sum(latency_ms) AS total_ms, count(*) AS n
FROM requests WHERE route IS NOT NULL AND latency_ms IS NOT NULL
GROUP BY ALL
"""

REQUEST_RATE_SQL = f"""
WITH {_DISTINCT_REQUESTS},
fanned AS (
    SELECT model, route, status,
           to_timestamp((epoch_us(ts) - epoch_us(ts) % 60000000) / 1000000 - 60 * k) AS window_start
    FROM requests, range(5) AS t(k)
    WHERE route IS NOT NULL
)
SELECT model, route, status, window_start, count(*) AS n, count(*) / 300.0 AS rate
FROM fanned GROUP BY ALL
"""

ERROR_RATE_SQL = f"""
WITH {_DISTINCT_REQUESTS}
SELECT model, route, {_window_start(300)} AS window_start,
       count(*) FILTER (status = '200') AS ok, count(*) FILTER (status <> '200') AS errors,
       (count(*) FILTER (status <> '200') / 300.0) / greatest(count(*) / 300.0, 1e-9) AS error_rate
FROM requests WHERE route IS NOT NULL GROUP BY ALL
"""

TRAFFIC_SPLIT_SQL = f"""
WITH {_DISTINCT_REQUESTS}
SELECT model, {_window_start(60)} AS window_start,
       count(*) FILTER (route = 'primary') / 60.0 AS primary_rps,
       count(*) FILTER (route = 'canary') / 60.0 AS canary_rps,
       count(*) FILTER (route = 'canary') / count(*) AS canary_share
FROM requests WHERE status = '200' AND route IN ('primary', 'canary') GROUP BY ALL
"""

LOG_LATENESS_SQL = f"""
WITH {_DISTINCT_REQUESTS}
SELECT model, {_window_start(3600)} AS hour_start, count(*) AS n,
       count(*) FILTER ((epoch_us(logged_ts) - epoch_us(ts)) / 1e6 > 300) AS late,
       max((epoch_us(logged_ts) - epoch_us(ts)) / 1e6) AS max_lateness_s
FROM requests GROUP BY ALL
"""

ASSIGN_ROUTES_SQL = """
WITH r AS (SELECT DISTINCT request_id, model FROM served_requests),
b AS (SELECT request_id, model,
             (('0x' || substr(md5('42:' || request_id::VARCHAR), 1, 8))::BIGINT % 100)::INTEGER AS bucket FROM r)
SELECT request_id, model, bucket, CASE WHEN bucket < 25 THEN 'canary' ELSE 'primary' END AS route FROM b
"""


def _bucket_quantile_sql(q: float, c: list[str]) -> str:
    bounds = [5, 10, 25, 50, 100, 200, 500, 1000]
    total = c[-1]
    rank = f"({q} * {total})"
    arms = []
    lo, below = "0", "0"
    for i, b in enumerate(bounds):
        arms.append(f"WHEN {c[i]} >= {rank} THEN {lo} + ({b} - {lo}) * ({rank} - {below}) / ({c[i]} - {below})")
        lo, below = str(b), c[i]
    return f"CASE WHEN {total} = 0 THEN NULL {' '.join(arms)} ELSE 1000 END"


_C = [f"c{i}" for i in range(9)]

LATENCY_QUANTILES_SQL = f"""
WITH {_DISTINCT_REQUESTS},
h AS (
    SELECT model, route, {_window_start(300)} AS window_start,
           {", ".join(f"count(*) FILTER (latency_ms <= {b}) AS c{i}" for i, b in enumerate([5, 10, 25, 50, 100, 200, 500, 1000]))},
           count(*) AS c8
    FROM requests WHERE route IS NOT NULL AND latency_ms IS NOT NULL GROUP BY ALL
)
SELECT model, route, window_start, c8 AS n,
       {_bucket_quantile_sql(0.5, _C)} AS p50, {_bucket_quantile_sql(0.9, _C)} AS p90
FROM h
"""


def _gate_counts_sql(seconds: int) -> str:
    bounds = [5, 10, 25, 50, 100, 200, 500, 1000]
    cols = []
    for r in ("primary", "canary"):
        cols.append(f"count(*) FILTER (route = '{r}' AND status = '200') AS ok_{r}")
        cols.append(f"count(*) FILTER (route = '{r}' AND status <> '200') AS e_{r}")
        cols += [f"count(*) FILTER (route = '{r}' AND latency_ms <= {b}) AS b{i}_{r}" for i, b in enumerate(bounds)]
        cols.append(f"count(latency_ms) FILTER (route = '{r}') AS b8_{r}")
    return f"""
WITH {_DISTINCT_REQUESTS},
g AS (
    SELECT model, {_window_start(seconds)} AS window_start, {", ".join(cols)}
    FROM requests WHERE route IS NOT NULL GROUP BY ALL
),
r AS (
    SELECT model, window_start,
           ok_primary / {seconds}.0 AS rps_primary, ok_canary / {seconds}.0 AS rps_canary,
           (e_primary / {seconds}.0) / greatest(ok_primary / {seconds}.0 + e_primary / {seconds}.0, 1e-9) AS err_primary,
           (e_canary / {seconds}.0) / greatest(ok_canary / {seconds}.0 + e_canary / {seconds}.0, 1e-9) AS err_canary,
           {_bucket_quantile_sql(0.9, [f"b{i}_primary" for i in range(9)])} AS p90_primary,
           {_bucket_quantile_sql(0.9, [f"b{i}_canary" for i in range(9)])} AS p90_canary
    FROM g
)"""


ROLLBACK_GATE_SQL = _gate_counts_sql(300) + """
SELECT model, window_start, p90_primary, p90_canary, err_primary,
       coalesce(p90_primary > p90_canary * 1.3, false) AS latency_bad,
       err_primary > 0.05 AS errors_bad,
       coalesce(p90_primary > p90_canary * 1.3, false) OR err_primary > 0.05 AS rollback
FROM r
"""

GAUGE_LATEST_SQL = """
SELECT metric, labels['model'] AS model, labels['instance'] AS instance, labels['stage'] AS stage,
       labels['route'] AS route, max(ts) AS ts, arg_max(value, ts) AS value
FROM metric_samples
WHERE metric IN ('model_test_auc', 'model_test_acc', 'model_version', 'canary_traffic_percent')
  AND NOT (lower(value::VARCHAR) LIKE '%nan%')
GROUP BY metric, labels
"""

COUNTER_RATE_SQL = f"""
WITH s AS (
    SELECT ts, labels, value, lag(value) OVER (PARTITION BY labels ORDER BY ts) AS prev
    FROM metric_samples WHERE metric = 'fastapi_requests_total'
),
inc AS (SELECT *, CASE WHEN prev IS NULL THEN NULL WHEN value >= prev THEN value - prev ELSE value END AS inc FROM s)
SELECT labels['model'] AS model, labels['instance'] AS instance, labels['route'] AS route, labels['status'] AS status,
       {_window_start(300)} AS window_start, coalesce(sum(inc), 0.0) AS increase, coalesce(sum(inc), 0.0) / 300 AS rate
FROM inc GROUP BY labels, window_start
"""

DEDUPE_REQUEST_LOG_SQL = f"""
WITH {_DISTINCT_REQUESTS}
SELECT request_id, ts, logged_ts, model, route, status, latency_ms, batch_size,
       status NOT IN ('400', '422') AS accepted, (epoch_us(logged_ts) - epoch_us(ts)) / 1e6 AS lateness_s
FROM requests
"""

STABILITY_GATE_SQL = f"""
WITH {_DISTINCT_REQUESTS},
fanned AS (
    SELECT model, route, status,
           to_timestamp((epoch_us(ts) - epoch_us(ts) % 60000000) / 1000000 - 60 * k) AS window_start
    FROM requests, range(15) AS t(k)
    WHERE route IS NOT NULL
),
c AS (
    SELECT model, window_start, count(*) FILTER (route = 'canary' AND status = '200') AS ok,
           count(*) FILTER (route = 'canary' AND status <> '200') AS e
    FROM fanned GROUP BY ALL
)
SELECT model, window_start, ok / 900.0 AS rps_canary,
       (e / 900.0) / greatest(ok / 900.0 + e / 900.0, 1e-9) AS err_canary,
       ok / 900.0 >= 0.02 AND (e / 900.0) / greatest(ok / 900.0 + e / 900.0, 1e-9) <= 0.02 AS stable
FROM c
"""

PROMOTION_GATE_SQL = _gate_counts_sql(300) + """,
cur AS (
    SELECT model, version, arg_max(CASE lower(trim(stage)) WHEN 'staging' THEN 'Staging'
               WHEN 'production' THEN 'Production' END, seq) AS stage, arg_max(run_id, seq) AS run_id
    FROM stage_events GROUP BY model, version
),
top AS (SELECT model, stage, arg_max(run_id, version) AS run_id FROM cur WHERE stage IS NOT NULL GROUP BY model, stage),
auc AS (
    SELECT t.model, t.stage,
           CASE WHEN lower(x.metrics['test_auc']::VARCHAR) LIKE '%nan%' THEN NULL ELSE x.metrics['test_auc'] END AS a
    FROM top t LEFT JOIN tracking_runs x USING (run_id)
),
aucs AS (SELECT model, max(a) FILTER (stage = 'Production') AS auc_prod, max(a) FILTER (stage = 'Staging') AS auc_canary
         FROM auc GROUP BY model),
j AS (SELECT r.*, aucs.auc_prod, aucs.auc_canary FROM r LEFT JOIN aucs USING (model)),
k AS (
    SELECT *,
           (auc_canary - auc_prod >= -0.005) OR auc_canary IS NULL OR auc_prod IS NULL AS auc_ok,
           rps_canary >= 0.02 AS traffic_ok,
           (p90_canary <= p90_primary * 1.1) OR p90_canary IS NULL OR p90_primary IS NULL AS latency_ok,
           err_canary <= 0.01 AND err_canary <= err_primary * 1.2 AS error_ok
    FROM j
)
SELECT model, window_start, rps_primary, rps_canary, err_primary, err_canary, p90_primary, p90_canary, auc_prod,
       auc_canary, auc_ok, traffic_ok, latency_ok, error_ok, auc_ok AND traffic_ok AND latency_ok AND error_ok AS promote
FROM k
"""

SCRAPED_LATENCY_QUANTILE_SQL = f"""
WITH s AS (
    SELECT ts, labels, value, lag(value) OVER (PARTITION BY labels ORDER BY ts) AS prev
    FROM metric_samples WHERE metric = 'fastapi_inference_latency_ms_bucket'
),
inc AS (SELECT *, CASE WHEN prev IS NULL THEN NULL WHEN value >= prev THEN value - prev ELSE value END AS inc FROM s),
g AS (
    SELECT labels['model'] AS model, labels['route'] AS route, {_window_start(300)} AS window_start,
           {", ".join(f"coalesce(sum(inc) FILTER (labels['le'] = '{b}'), 0.0) AS c{i}" for i, b in enumerate(['5', '10', '25', '50', '100', '200', '500', '1000', '+Inf']))}
    FROM inc GROUP BY ALL
)
SELECT model, route, window_start, c8 AS total,
       {_bucket_quantile_sql(0.5, _C)} AS p50, {_bucket_quantile_sql(0.9, _C)} AS p90
FROM g
"""
