"""Scoring jobs: labelled rows, replayed request logs, version evaluation, skew.

Standardisation runs on the JVM against the scaler arrays of each (model, version),
a table of one row per version that is broadcast at run time. The network runs in
an Arrow-batched pandas UDF with the needed versions' weights broadcast.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.exprs import FEATURES, norm_route
from keelson.operators import drift as D
from keelson.operators.joins import broadcast_if_small
from keelson.operators import metrics as M
from keelson.operators import model as NN
from keelson.operators import prepare as P
from keelson.plans.drift import distinct_rows
from keelson.sources import requests as REQ
from keelson.sources.tables import fresh_folder, read_table, written_once


def artefact_versions(scaler_params: DataFrame, layer_weights: DataFrame) -> DataFrame:
    """(model, version) present in both the scaler and the weights tables."""
    return scaler_params.select("model", "version").distinct().join(
        layer_weights.select("model", "version").distinct(), ["model", "version"]
    )


def standardised_vector(df: DataFrame, arrays: DataFrame, vector: str) -> DataFrame:
    """Adds ``x``: the standardised vector, joining arrays on (model, version)."""
    j = df.join(arrays, ["model", "version"])
    x = F.zip_with(
        F.zip_with(F.col(vector), F.col("means"), lambda v, m: v - m), F.col("scales"), lambda d, s: d / s
    )
    return j.withColumn("x", x).drop("means", "scales")


def score_rows(spark: SparkSession, labelled: DataFrame, scaler_params: DataFrame, layer_weights: DataFrame,
               versions: DataFrame | None = None) -> DataFrame:
    """Probability per distinct labelled row with its model's newest complete version
    (or with every version in ``versions``, which has model and version)."""
    rows = distinct_rows(labelled)
    have = artefact_versions(scaler_params, layer_weights)
    if versions is None:
        versions = have.groupBy("model").agg(F.max("version").alias("version"))
    else:
        versions = versions.join(have, ["model", "version"])
    arrays = broadcast_if_small(P.scaler_arrays(
        scaler_params.dropDuplicates(["model", "version", "feature"]).join(versions, ["model", "version"]),
        ["model", "version"],
    ))
    bank = NN.collect_bank(layer_weights, versions)
    vec = rows.select("row_id", "model", "target", F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("raw"))
    scored = NN.score_vectors(standardised_vector(vec.join(broadcast_if_small(versions), "model"), arrays, "raw"), bank, spark)
    return scored.select(
        "row_id", "model", "version", "probability", F.col("target").alias("label"),
        M.threshold_predict("probability").alias("predicted"),
    )


def run_score_rows(spark, root):
    """Probability of every labelled row under its model's newest complete version."""
    return score_rows(spark, read_table(spark, root, "labelled_rows"), read_table(spark, root, "scaler_params"),
                      read_table(spark, root, "layer_weights"))


def evaluate_versions(spark: SparkSession, labelled: DataFrame, scaler_params: DataFrame,
                      layer_weights: DataFrame) -> DataFrame:
    """Every complete version of a model scored on that model's usable rows, with its metrics."""
    usable = P.usable_rows(labelled)
    versions = artefact_versions(scaler_params, layer_weights)
    scored = score_rows(spark, usable, scaler_params, layer_weights, versions)
    return M.binary_metrics(scored, ["model", "version"], "label", "probability")


def run_evaluate_versions(spark, root):
    """Confusion counts, AUC, accuracy, precision, recall and F1 of every stored version."""
    return evaluate_versions(spark, read_table(spark, root, "labelled_rows"), read_table(spark, root, "scaler_params"),
                             read_table(spark, root, "layer_weights"))


# ----------------------------------------------------------------------------- request bodies


def parse_request_bodies(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(instances, quarantine) of the distinct requests."""
    req = raw.select("request_id", "ts", "model", "route", "body").dropDuplicates(["request_id"])
    checked = REQ.with_validation(req)
    return REQ.instances(checked), REQ.quarantine(checked)


def run_parse_request_bodies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per instance of every valid body; writes rejected bodies to a quarantine table."""
    out = out or fresh_folder(spark, "parsed-requests")
    raw = read_table(spark, root, "served_requests")
    req = raw.select("request_id", "ts", "model", "route", "body").dropDuplicates(["request_id"])
    checked = REQ.with_validation(req).drop("body")
    checked.write.mode("overwrite").parquet(os.path.join(out, "checked"))
    saved = spark.read.parquet(os.path.join(out, "checked"))
    REQ.quarantine(saved).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return REQ.instances(saved)


def deployment_intervals(deployments: DataFrame) -> DataFrame:
    """For each (model, route), the time each deployment row is the latest one in force.

    A request at time t uses the row with the highest seq among rows with ts <= t,
    so row i holds from its ts until the earliest ts of any later-seq row.
    """
    d = deployments.select("model", norm_route("route").alias("route"), "seq", "ts", "source_version")
    later = Window.partitionBy("model", "route").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return d.withColumn("valid_to", F.min("ts").over(later)).select(
        "model", "route", F.col("ts").alias("valid_from"), "valid_to", F.col("source_version").alias("version")
    )


def score_requests(spark: SparkSession, checked: DataFrame, deployments: DataFrame, scaler_params: DataFrame,
                   layer_weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores validated requests with the version serving their route at request time.

    ``checked`` has request_id, ts, model, route, reason and instances. Returns
    (scored instances, rejected requests with a reason).
    """
    r = checked.withColumn("route", norm_route("route"))
    iv = deployment_intervals(deployments)
    have = artefact_versions(scaler_params, layer_weights)
    iv = broadcast_if_small(iv.join(have, ["model", "version"], "left_semi"))
    cond = (
        (r["model"] == iv["model"]) & (r["route"] == iv["route"]) & (r["ts"] >= iv["valid_from"])
        & (iv["valid_to"].isNull() | (r["ts"] < iv["valid_to"]))
    )
    routed = r.join(iv, cond, "left").select(r["*"], iv["version"])
    why = F.coalesce(
        F.col("reason"),
        F.when(F.col("route").isNull(), F.lit("no_route")),
        F.when(F.col("version").isNull(), F.lit("no_deployed_version")),
    )
    rejected = REQ.rows_where(routed, why.isNotNull(), ["request_id", "model", "ts", why.alias("reason")])
    served = routed.withColumn("instances", F.when(why.isNull(), F.col("instances")))
    arrays = broadcast_if_small(P.scaler_arrays(
        scaler_params.dropDuplicates(["model", "version", "feature"]).join(have, ["model", "version"], "left_semi"),
        ["model", "version"],
    ))
    bank = NN.collect_bank(layer_weights, have)
    inst = served.select("request_id", "model", "route", "version", F.posexplode("instances").alias("position", "raw"))
    scored = NN.score_vectors(standardised_vector(inst, arrays, "raw"), bank, spark)
    out = scored.select("request_id", F.col("position").cast("int"), "model", "route", F.col("version").cast("int"),
                        "probability")
    return out, rejected


def routed_score(spark: SparkSession, raw_requests: DataFrame, deployments: DataFrame, scaler_params: DataFrame,
                 layer_weights: DataFrame, percent: int = 25, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Validate, route, standardise and score, the way the serving endpoint handles a request.

    Each request goes to the canary when its seeded id hash falls below ``percent`` and
    to primary otherwise, so all instances of a request share a route; the version is the
    one deployed on that route at request time. The plan adds no shuffle beyond the
    de-duplication of the log: routing is a projection and the version, scaler and
    weights tables are broadcast.
    """
    from keelson.functions.exprs import key_bucket

    req = raw_requests.select("request_id", "ts", "model", "body").dropDuplicates(["request_id"])
    routed = req.withColumn(
        "route", F.when(key_bucket("request_id", seed, 100) < F.lit(percent), F.lit("canary")).otherwise(F.lit("primary"))
    )
    checked = REQ.with_validation(routed).drop("body")
    return score_requests(spark, checked, deployments, scaler_params, layer_weights)


def run_routed_score(spark: SparkSession, root: str) -> DataFrame:
    """Every logged body scored on the route its seeded hash picks."""
    scored, _ = routed_score(spark, read_table(spark, root, "served_requests"), read_table(spark, root, "deployments"),
                             read_table(spark, root, "scaler_params"), read_table(spark, root, "layer_weights"))
    return scored


def _checked_requests(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "served_requests")
    req = raw.select("request_id", "ts", "model", "route", "body").dropDuplicates(["request_id"])
    return REQ.with_validation(req).drop("body")


def run_score_logged_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every logged instance scored by the version serving its route; writes rejects to quarantine."""
    out = out or fresh_folder(spark, "scored-requests")
    scored, rejected = score_requests(
        spark, _checked_requests(spark, root), read_table(spark, root, "deployments"),
        read_table(spark, root, "scaler_params"), read_table(spark, root, "layer_weights"),
    )
    rejected.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return scored


def prediction_drift(scored: DataFrame) -> DataFrame:
    """Canary against primary probabilities per model: counts, means and KS distance."""
    p = written_once(scored.filter(F.col("probability").isNotNull()).select("model", "route", "probability"), "probabilities")
    primary, canary = F.col("route") == "primary", F.col("route") == "canary"
    means = p.groupBy("model").agg(F.avg(F.when(primary, F.col("probability"))).alias("mean_primary"),
                                   F.avg(F.when(canary, F.col("probability"))).alias("mean_canary"))
    values = p.withColumnRenamed("probability", "value")
    ks = D.ks_distance(D.counted_sides(values.filter(primary), values.filter(canary), ["model"]), ["model"])
    return means.join(ks, "model").select(
        "model", F.col("n_base").alias("n_primary"), F.col("n_batch").alias("n_canary"), "mean_primary", "mean_canary", "ks"
    )


def run_prediction_drift(spark, root):
    """Per model, canary against primary predicted probabilities: counts, means and KS."""
    scored, _ = score_requests(
        spark, _checked_requests(spark, root), read_table(spark, root, "deployments"),
        read_table(spark, root, "scaler_params"), read_table(spark, root, "layer_weights"),
    )
    return prediction_drift(scored)


def serving_skew(labelled: DataFrame, raw_requests: DataFrame, bins: int = 10) -> DataFrame:
    """Per model and feature: KS and PSI of the instances sent for scoring against the labelled rows."""
    G = ["model", "feature"]
    inst, _ = parse_request_bodies(raw_requests)
    wide = inst.select("model", *[F.col("values")[i].alias(f) for i, f in enumerate(FEATURES)])
    both = D.counted_sides(D.long_values(distinct_rows(labelled), ["model"]), D.long_values(wide, ["model"]), G)
    return D.single_batch_drift_joint(both, G, bins).select(*G, "n_base", "n_batch", "ks", "psi")


def run_serving_skew(spark, root):
    """Per model and feature, KS and PSI of the served inputs against the labelled rows."""
    return serving_skew(read_table(spark, root, "labelled_rows"), read_table(spark, root, "served_requests"))


# ----------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables: the forward pass written as joins on the weights in
# long form (one row per weight), an independent check of the vectorised scorer.

SCORE_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM labelled_rows),
have AS (SELECT DISTINCT s.model, s.version FROM scaler_params s JOIN layer_weights w USING (model, version)),
ver AS (SELECT model, max(version) AS version FROM have GROUP BY model),
sp AS (SELECT DISTINCT * FROM scaler_params),
long AS (FROM (SELECT row_id, model, """ + ", ".join(FEATURES) + """ FROM d)
         UNPIVOT INCLUDE NULLS (value FOR feature IN (""" + ", ".join(FEATURES) + """))),
x0 AS (
    SELECT l.row_id, l.model, v.version, p.position AS i, (l.value - p.mean) / p.scale AS x,
           l.value IS NULL OR lower(l.value::VARCHAR) LIKE '%nan%' AS bad
    FROM long l JOIN ver v USING (model) JOIN sp p ON p.model = l.model AND p.version = v.version AND p.feature = l.feature
),
bad AS (SELECT row_id, bool_or(bad) AS bad FROM x0 GROUP BY row_id),
wl AS (SELECT DISTINCT model, version, layer, weights, bias, activation FROM layer_weights),
wr AS (SELECT model, version, layer, i, weights[i + 1] AS row FROM (SELECT *, unnest(range(len(weights))) AS i FROM wl)),
w AS (SELECT model, version, layer, i, j, row[j + 1] AS w FROM (SELECT *, unnest(range(len(row))) AS j FROM wr)),
b AS (SELECT model, version, layer, j, bias[j + 1] AS b, activation FROM (SELECT *, unnest(range(len(bias))) AS j FROM wl)),
h1 AS (
    SELECT x0.row_id, x0.model, x0.version, w.j AS i, sum(x0.x * w.w) AS z
    FROM x0 JOIN w ON w.model = x0.model AND w.version = x0.version AND w.layer = 0 AND w.i = x0.i
    GROUP BY ALL
),
a1 AS (SELECT h.row_id, h.model, h.version, h.i, greatest(h.z + b.b, 0) AS x
       FROM h1 h JOIN b ON b.model = h.model AND b.version = h.version AND b.layer = 0 AND b.j = h.i),
h2 AS (
    SELECT a.row_id, a.model, a.version, w.j AS i, sum(a.x * w.w) AS z
    FROM a1 a JOIN w ON w.model = a.model AND w.version = a.version AND w.layer = 1 AND w.i = a.i
    GROUP BY ALL
),
a2 AS (SELECT h.row_id, h.model, h.version, h.i, greatest(h.z + b.b, 0) AS x
       FROM h2 h JOIN b ON b.model = h.model AND b.version = h.version AND b.layer = 1 AND b.j = h.i),
h3 AS (
    SELECT a.row_id, a.model, a.version, sum(a.x * w.w) AS z
    FROM a2 a JOIN w ON w.model = a.model AND w.version = a.version AND w.layer = 2 AND w.i = a.i
    GROUP BY ALL
),
p AS (SELECT h.row_id, h.model, h.version, 1 / (1 + exp(-(h.z + b.b))) AS probability
      FROM h3 h JOIN b ON b.model = h.model AND b.version = h.version AND b.layer = 2 AND b.j = 0)
SELECT d.row_id, d.model, v.version, CASE WHEN bad.bad THEN NULL ELSE p.probability END AS probability,
       d.target AS label, CASE WHEN bad.bad THEN NULL ELSE (p.probability >= 0.5)::INTEGER END AS predicted
FROM d JOIN ver v USING (model) LEFT JOIN p USING (row_id) LEFT JOIN bad USING (row_id)
"""

_USABLE = " AND ".join(f"{f} IS NOT NULL AND NOT (lower({f}::VARCHAR) LIKE '%nan%')" for f in FEATURES)

EVALUATE_VERSIONS_SQL = (
    SCORE_ROWS_SQL
    .replace("WITH d AS (SELECT DISTINCT * FROM labelled_rows),",
             f"WITH d AS (SELECT DISTINCT * FROM labelled_rows WHERE target IN (0, 1) AND {_USABLE}),", 1)
    .replace("ver AS (SELECT model, max(version) AS version FROM have GROUP BY model),", "ver AS (SELECT model, version FROM have),", 1)
    .replace("bad AS (SELECT row_id, bool_or(bad) AS bad FROM x0 GROUP BY row_id),",
             "bad AS (SELECT row_id, version, bool_or(bad) AS bad FROM x0 GROUP BY row_id, version),", 1)
    .rsplit("SELECT d.row_id", 1)[0].rstrip()
    + """,
scored AS (
    SELECT d.model, v.version, p.probability, d.target AS label
    FROM d JOIN ver v USING (model) JOIN p ON p.row_id = d.row_id AND p.version = v.version
),
counts AS (
    SELECT model, version, count(*) AS n,
           count(*) FILTER (probability >= 0.5 AND label = 1) AS tp, count(*) FILTER (probability >= 0.5 AND label = 0) AS fp,
           count(*) FILTER (probability < 0.5 AND label = 1) AS fn, count(*) FILTER (probability < 0.5 AND label = 0) AS tn
    FROM scored GROUP BY ALL
),
ps AS (SELECT model, version, probability, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg
       FROM scored GROUP BY ALL),
ranked AS (SELECT *, sum(neg) OVER (PARTITION BY model, version ORDER BY probability ROWS UNBOUNDED PRECEDING) - neg AS below
           FROM ps),
auc AS (SELECT model, version, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                                    THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
        FROM ranked GROUP BY ALL)
SELECT c.model, c.version, n, tp, fp, fn, tn, auc, (tp + tn) / n AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM counts c JOIN auc USING (model, version)
"""
)

_FORWARD = "wl AS" + SCORE_ROWS_SQL.split("wl AS", 1)[1].rsplit("SELECT d.row_id", 1)[0].rstrip()

SCORE_LOGGED_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, ts, model, lower(trim(route)) AS route, body FROM served_requests),
k AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.instances') END AS inst
      FROM r),
e AS (SELECT *, CASE WHEN json_type(inst) = 'ARRAY' THEN json_extract(inst, '$[*]') END AS rows FROM k),
valid AS (
    SELECT * FROM e
    WHERE rows IS NOT NULL AND len(rows) > 0 AND route IS NOT NULL
      AND list_bool_and(list_transform(rows, lambda x: json_type(x) = 'ARRAY' AND json_array_length(x) = 20
              AND list_bool_and(list_transform(json_extract(x, '$[*]'),
                                               lambda y: json_type(y) IN ('BIGINT', 'UBIGINT', 'DOUBLE')))))
),
dep AS (SELECT model, lower(trim(route)) AS route, seq, ts, source_version FROM deployments),
pick AS (
    SELECT v.request_id, arg_max(d.source_version, d.seq) AS version
    FROM valid v JOIN dep d ON d.model = v.model AND d.route = v.route AND d.ts <= v.ts
    GROUP BY v.request_id
),
have AS (SELECT DISTINCT s.model, s.version FROM scaler_params s JOIN layer_weights w USING (model, version)),
sp AS (SELECT DISTINCT * FROM scaler_params),
inst AS (
    SELECT v.request_id, v.model, v.route, p.version, position, v.rows[position + 1] AS row
    FROM (SELECT *, unnest(range(len(rows))) AS position FROM valid) v
    JOIN pick p USING (request_id)
    JOIN have h ON h.model = v.model AND h.version = p.version
),
x0 AS (
    SELECT inst.request_id * 1000 + inst.position AS row_id, inst.model, inst.version, inst.i AS i,
           (json_extract(row, '$[' || i || ']')::DOUBLE - sp.mean) / sp.scale AS x
    FROM (SELECT *, unnest(range(20)) AS i FROM inst) inst
    JOIN sp ON sp.model = inst.model AND sp.version = inst.version AND sp.position = inst.i
),
""" + _FORWARD + """
SELECT i.request_id, i.position::INTEGER AS position, i.model, i.route, i.version::INTEGER AS version, p.probability
FROM inst i JOIN p ON p.row_id = i.request_id * 1000 + i.position
"""

PREDICTION_DRIFT_SQL = f"""
WITH s AS ({SCORE_LOGGED_REQUESTS_SQL}),
c AS (
    SELECT model, probability AS value, count(*) FILTER (route = 'primary') AS nb, count(*) FILTER (route = 'canary') AS na
    FROM s WHERE probability IS NOT NULL GROUP BY ALL
),
cdf AS (
    SELECT *, sum(nb) OVER w AS cb, sum(na) OVER w AS ca,
           sum(nb) OVER (PARTITION BY model) AS tb, sum(na) OVER (PARTITION BY model) AS ta
    FROM c WINDOW w AS (PARTITION BY model ORDER BY value ROWS UNBOUNDED PRECEDING)
),
ks AS (SELECT model, max(abs(cb / tb - ca / ta)) AS ks FROM cdf WHERE tb > 0 AND ta > 0 GROUP BY model),
m AS (
    SELECT model, count(*) FILTER (route = 'primary') AS n_primary, count(*) FILTER (route = 'canary') AS n_canary,
           avg(probability) FILTER (route = 'primary') AS mean_primary, avg(probability) FILTER (route = 'canary') AS mean_canary
    FROM s WHERE probability IS NOT NULL GROUP BY model
)
SELECT model, n_primary, n_canary, mean_primary, mean_canary, ks FROM m JOIN ks USING (model)
WHERE n_primary > 0 AND n_canary > 0
"""

PARSE_REQUEST_BODIES_SQL = (
    SCORE_LOGGED_REQUESTS_SQL.split("dep AS (", 1)[0].replace(" AND route IS NOT NULL", "", 1).rstrip().rstrip(",")
    + """
SELECT request_id, model, position::INTEGER AS position,
       list_transform(json_extract(rows[position + 1], '$[*]'), lambda y: y::DOUBLE) AS "values"
FROM (SELECT *, unnest(range(len(rows))) AS position FROM valid)
"""
)

ROUTED_SCORE_SQL = SCORE_LOGGED_REQUESTS_SQL.replace(
    "WITH r AS (SELECT DISTINCT request_id, ts, model, lower(trim(route)) AS route, body FROM served_requests),",
    "WITH r AS (SELECT request_id, ts, model, CASE WHEN (('0x' || substr(md5('42:' || request_id::VARCHAR), 1, 8))::BIGINT"
    " % 100) < 25 THEN 'canary' ELSE 'primary' END AS route, body"
    " FROM (SELECT DISTINCT request_id, ts, model, body FROM served_requests)),",
    1,
)


def _serving_skew_sql() -> str:
    from keelson.plans import drift as DPL

    parsed = SCORE_LOGGED_REQUESTS_SQL.split("dep AS (", 1)[0].replace(" AND route IS NOT NULL", "", 1).rstrip()
    feats = ", ".join(FEATURES)
    return parsed + f"""
inst AS (SELECT model, rows[position + 1] AS row FROM (SELECT *, unnest(range(len(rows))) AS position FROM valid)),
bv AS (SELECT model, 'f' || i AS feature, json_extract(row, '$[' || i || ']')::DOUBLE AS value
       FROM (SELECT *, unnest(range(20)) AS i FROM inst)),
d AS (SELECT DISTINCT * FROM labelled_rows),
long AS (UNPIVOT (SELECT row_id, model, {feats} FROM d) ON {feats} INTO NAME feature VALUE value),
v AS (
    SELECT model, feature, true AS base, value FROM long
    WHERE value IS NOT NULL AND NOT (lower(value::VARCHAR) LIKE '%nan%')
    UNION ALL
    SELECT model, feature, false AS base, value FROM bv
),{DPL._CUTS},{DPL._PSI},{DPL._KS}
SELECT ks.model, ks.feature, ks.n_base, ks.n_batch, ks.ks, psi.psi FROM ks JOIN psi USING (model, feature)
"""


SERVING_SKEW_SQL = _serving_skew_sql()
