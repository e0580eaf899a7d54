"""Drift jobs over the labelled rows of every model.

Each job splits a model's rows at a cutoff on ``observed_ts`` (baseline before it,
batch from it on), counts each feature's distinct values on both sides in one
pass, and derives its statistic from those counts. A repeated ``row_id`` counts
once; NULL and NaN values are dropped per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.exprs import FEATURES, utc_day
from keelson.operators import drift as D
from keelson.sources.tables import read_table, written_once

G = ["model", "feature"]


def distinct_rows(labelled: DataFrame, features=FEATURES) -> DataFrame:
    """One row per ``row_id``; repeated rows are identical copies."""
    return labelled.select("row_id", "model", "observed_ts", *features, *(
        ["target"] if "target" in labelled.columns else [])).dropDuplicates(["row_id"])


def side_counts(
    labelled: DataFrame,
    cutoff: str = D.DEFAULT_CUTOFF,
    batch_key=None,
    features=FEATURES,
):
    """Baseline counts ``(model, feature, value, n)`` and batch counts
    ``(model, [batch key,] feature, value, n)``. ``batch_key`` is an optional
    ``(name, column)`` that cuts the batch into several, such as one per day."""
    rows = distinct_rows(labelled, features).withColumn("_base", D.is_baseline("observed_ts", cutoff))
    ids = ["model", "_base"]
    bk = []
    if batch_key is not None:
        name, expr = batch_key
        rows = rows.withColumn(name, expr)
        ids.append(name)
        bk = [name]
    long = D.long_values(rows, ids, features)
    base = D.value_counts(long.filter(F.col("_base")), G)
    batch = D.value_counts(long.filter(~F.col("_base")), ["model", *bk, "feature"])
    return rows, base, batch, bk


def joint_side_counts(labelled: DataFrame, cutoff: str = D.DEFAULT_CUTOFF, features=FEATURES) -> DataFrame:
    """Baseline and batch counts of every distinct value side by side (``nb``, ``na``),
    from one aggregation over the unpivoted rows, written once for the steps that read them."""
    rows = distinct_rows(labelled, features).withColumn("_base", D.is_baseline("observed_ts", cutoff))
    long = D.long_values(rows, ["model", "_base"], features)
    counts = long.groupBy(*G, "value").agg(
        F.count_if(F.col("_base")).alias("nb"), F.count_if(~F.col("_base")).alias("na")
    )
    return written_once(counts, "value-counts")


def baseline_cuts(labelled: DataFrame, cutoff: str = D.DEFAULT_CUTOFF, bins: int = 10) -> DataFrame:
    _, base, _, _ = side_counts(labelled, cutoff)
    return D.quantile_cuts(base, G, bins).select("model", "feature", "n_base", "n_cuts", "cuts")


def bin_counts(labelled: DataFrame, cutoff: str = D.DEFAULT_CUTOFF, bins: int = 10) -> DataFrame:
    both = joint_side_counts(labelled, cutoff)
    cuts = D.cuts_from_cdf(D.joint_cdf(both, G), G, bins)
    slots = D.bin_table(cuts, G)
    counts = D.joint_bins(both, cuts, G).filter(F.col("bin").isNotNull()).select(
        *G, "bin", F.col("nb").alias("n_base"), F.col("na").alias("n_batch"))
    return (
        slots.join(counts, G + ["bin"], "left")
        .select(
            *G, "bin", "lo", "hi",
            F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
            F.coalesce("n_batch", F.lit(0)).cast("long").alias("n_batch"),
        )
    )


def psi_by_feature(labelled: DataFrame, cutoff: str = D.DEFAULT_CUTOFF, bins: int = 10) -> DataFrame:
    both = joint_side_counts(labelled, cutoff)
    cuts = D.quantile_cuts(both.filter("nb > 0").select(*G, "value", F.col("nb").alias("n")), G, bins)
    return D.psi_from_bins(D.joint_bins(both, cuts, G), cuts, G).select(
        *G, "n_base", "n_batch", "n_bins", "n_out_of_range", "psi"
    )


def ks_by_feature(labelled: DataFrame, cutoff: str = D.DEFAULT_CUTOFF) -> DataFrame:
    return D.ks_from_cdf(D.joint_cdf(joint_side_counts(labelled, cutoff), G), G).select(*G, "n_base", "n_batch", "ks")


def wasserstein_by_feature(labelled: DataFrame, cutoff: str = D.DEFAULT_CUTOFF, threshold: float = 0.1) -> DataFrame:
    both = joint_side_counts(labelled, cutoff)
    w = D.w1_from_cdf(D.joint_cdf(both, G, with_next=True), G)
    base = both.filter(F.col("nb") > 0).select(*G, "value", F.col("nb").alias("n"))
    std = D.population_std(base, G)
    score = F.col("w1") / F.greatest(F.col("std_base"), F.lit(0.001))
    return w.join(std, G).select(
        *G, "n_base", "n_batch", "w1", "std_base", score.alias("score"), (score >= F.lit(threshold)).alias("drifted")
    )


def per_feature_drift(base: DataFrame, batch: DataFrame, bk=(), bins: int = 10) -> DataFrame:
    """KS and PSI side by side for every feature with values on both sides."""
    if not bk:
        return D.single_batch_drift(base, batch, G, bins)
    keys = G + list(bk)
    ks = D.ks_table(base, batch, G, bk)
    psi = D.psi_table(base, batch, G, bk, bins=bins).drop("n_base", "n_batch")
    return ks.join(psi, keys)


def _side_rows(rows: DataFrame, by) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.count_if(F.col("_base")).alias("n_base"), F.count_if(~F.col("_base")).alias("n_batch")
    )


def drift_check_tables(labelled: DataFrame, cutoff: str = D.DEFAULT_CUTOFF, bins: int = 10):
    """Per-feature KS and PSI, and the per-model decision."""
    per_feature = feature_drift(labelled, cutoff, bins)
    return per_feature, drift_decisions(labelled, per_feature, cutoff)


def feature_drift(labelled: DataFrame, cutoff: str = D.DEFAULT_CUTOFF, bins: int = 10) -> DataFrame:
    """KS and PSI per model and feature."""
    return D.single_batch_drift_joint(joint_side_counts(labelled, cutoff), G, bins)


def drift_decisions(labelled: DataFrame, per_feature: DataFrame, cutoff: str = D.DEFAULT_CUTOFF) -> DataFrame:
    """The per-model decision from the drift of its features."""
    rows = distinct_rows(labelled).withColumn("_base", D.is_baseline("observed_ts", cutoff))
    sides = _side_rows(rows, ["model"]).filter((F.col("n_base") > 0) & (F.col("n_batch") > 0))
    decision = D.drift_decision(per_feature, ["model"])
    return sides.join(decision, "model", "left").select(
        "model",
        F.col("n_base").cast("long"),
        F.col("n_batch").cast("long"),
        "ks_mean",
        "psi_mean",
        F.coalesce("drift_detected", F.lit(False)).alias("drift_detected"),
    )


def drift_check(labelled: DataFrame, cutoff: str = D.DEFAULT_CUTOFF, bins: int = 10) -> DataFrame:
    return drift_check_tables(labelled, cutoff, bins)[1]


def daily_drift(labelled: DataFrame, cutoff: str = D.DEFAULT_CUTOFF, bins: int = 10) -> DataFrame:
    """Each UTC day from the cutoff on, as its own batch against the same baseline."""
    rows, base, batch, bk = side_counts(labelled, cutoff, batch_key=("day", utc_day("observed_ts")))
    per_feature = per_feature_drift(base, batch, bk, bins)
    days = rows.filter(~F.col("_base")).groupBy("model", "day").agg(F.count(F.lit(1)).alias("n_batch"))
    has_base = rows.filter(F.col("_base")).select("model").distinct()
    decision = D.drift_decision(per_feature, ["model", "day"])
    return days.join(has_base, "model").join(decision, ["model", "day"], "left").select(
        "model", "day", F.col("n_batch").cast("long"), "ks_mean", "psi_mean",
        F.coalesce("drift_detected", F.lit(False)).alias("drift_detected"),
    )


def shift_features(labelled: DataFrame, shift: float = 0.5, features=FEATURES) -> DataFrame:
    """Adds ``shift`` to every even-positioned feature; other columns pass through."""
    out = []
    for c in labelled.columns:
        if c in features and features.index(c) % 2 == 0:
            out.append((F.col(c) + F.lit(float(shift))).alias(c))
        else:
            out.append(F.col(c))
    return labelled.select(*out)


def simulated_drift_check(labelled: DataFrame, cutoff: str = D.DEFAULT_CUTOFF, shift: float = 0.7, bins: int = 10) -> DataFrame:
    """The baseline against a copy of itself shifted on even features; the monitor must fire."""
    rows = distinct_rows(labelled).filter(D.is_baseline("observed_ts", cutoff))
    both = D.counted_sides(D.long_values(rows, ["model"]), D.long_values(shift_features(rows, shift), ["model"]), G)
    per_feature = D.single_batch_drift_joint(both, G, bins)
    n = rows.groupBy("model").agg(F.count(F.lit(1)).alias("n_base"))
    return n.join(D.drift_decision(per_feature, ["model"]), "model").select(
        "model", F.col("n_base").cast("long"), F.col("n_base").cast("long").alias("n_batch"),
        "ks_mean", "psi_mean", "drift_detected",
    )


# ----------------------------------------------------------------------------- table-folder entry points


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labelled_rows")


def run_baseline_cuts(spark, root):
    """Per model and feature, the distinct baseline quantile cuts (deciles) that define the drift bins."""
    return baseline_cuts(_labelled(spark, root))


def run_bin_counts(spark, root):
    """Per model, feature and bin, how many baseline and batch values fall in each baseline bin."""
    return bin_counts(_labelled(spark, root))


def run_psi_by_feature(spark, root):
    """PSI of every feature of every model, batch against baseline, with its bin and range counts."""
    return psi_by_feature(_labelled(spark, root))


def run_ks_by_feature(spark, root):
    """Two-sample KS distance of every feature of every model, batch against baseline."""
    return ks_by_feature(_labelled(spark, root))


def run_wasserstein_by_feature(spark, root):
    """W1 distance per model and feature over the baseline deviation, with the drift flag."""
    return wasserstein_by_feature(_labelled(spark, root))


def run_daily_drift(spark, root):
    """Mean KS and PSI of each day's rows against the frozen baseline, per model."""
    return daily_drift(_labelled(spark, root))


def run_simulated_drift_check(spark, root):
    """The drift check of each baseline against itself shifted by 0.7 on even features."""
    return simulated_drift_check(_labelled(spark, root))


def run_shift_features(spark, root):
    """A copy of the labelled rows with 0.5 added to every even-positioned feature."""
    return shift_features(_labelled(spark, root), 0.5)


def run_drift_check_summary(spark, root):
    """The per-model drift decision alone, without recording the run."""
    return drift_check(_labelled(spark, root))


def drift_report(labelled: DataFrame, cutoff: str = D.DEFAULT_CUTOFF) -> DataFrame:
    """Per model and feature, the test the report preset chooses, its score and flag."""
    from keelson.operators.report import drift_report as report

    return report(None, None, ["model"], both=joint_side_counts(labelled, cutoff))


def run_drift_report(spark, root):
    """Per model and feature, the test chosen by size and cardinality, its score and flag."""
    return drift_report(_labelled(spark, root))


def run_frequent_values(spark, root):
    """The ten most frequent values of every model and feature, which show constants, defaults and placeholders."""
    from keelson.operators.profile import frequent_values

    return frequent_values(distinct_rows(_labelled(spark, root)))


def run_column_profile(spark, root):
    """Exact per-feature profile of each model's rows: counts, extremes, moments, quartiles, distinct values."""
    from keelson.operators.profile import column_profile

    return column_profile(distinct_rows(_labelled(spark, root)))


def run_approx_column_profile(spark, root):
    """The column profile with sketch quartiles and distinct counts."""
    from keelson.operators.profile import approx_column_profile

    return approx_column_profile(distinct_rows(_labelled(spark, root)))


# ----------------------------------------------------------------------------- reference SQL
# NaN is recognised through its text form: DuckDB may fold isnan() to false from
# Parquet statistics, which do not record NaN.
# DuckDB SQL over the same tables, stating what each job returns with the default
# cutoff and 10 bins.

_F = ", ".join(FEATURES)
_SIDES = f"""
    d AS (SELECT DISTINCT * FROM labelled_rows),
    long AS (
        UNPIVOT (SELECT row_id, model, observed_ts < TIMESTAMPTZ '2026-11-24 00:00:00+00' AS base, {_F} FROM d)
        ON {_F} INTO NAME feature VALUE value
    ),
    v AS (SELECT model, feature, base, value FROM long WHERE value IS NOT NULL AND NOT (lower(value::VARCHAR) LIKE '%nan%'))"""

_CUTS = """
    q AS (SELECT model, feature, count(*) AS n, list(value ORDER BY value) AS vs FROM v WHERE base GROUP BY ALL),
    cuts AS (
        SELECT model, feature, n AS n_base, list_sort(list_distinct([""" + ", ".join(
    f"vs[(n - 1) * {k} // 10 + 1] + ((n - 1) * {k} % 10) / 10 * (vs[least((n - 1) * {k} // 10 + 1, n - 1) + 1] - vs[(n - 1) * {k} // 10 + 1])"
    for k in range(11)) + """])) AS cuts
        FROM q
    )"""

BASELINE_CUTS_SQL = f"""
WITH {_SIDES},{_CUTS}
SELECT model, feature, n_base, len(cuts)::INTEGER AS n_cuts, cuts FROM cuts
"""

_KS = """
    c AS (SELECT model, feature, value, count(*) FILTER (base) AS nb, count(*) FILTER (NOT base) AS na FROM v GROUP BY ALL),
    cdf AS (
        SELECT *, sum(nb) OVER w AS cb, sum(na) OVER w AS ca,
               sum(nb) OVER (PARTITION BY model, feature) AS tb, sum(na) OVER (PARTITION BY model, feature) AS ta
        FROM c WINDOW w AS (PARTITION BY model, feature ORDER BY value ROWS UNBOUNDED PRECEDING)
    ),
    ks AS (
        SELECT model, feature, max(tb)::BIGINT AS n_base, max(ta)::BIGINT AS n_batch, max(abs(cb / tb - ca / ta)) AS ks
        FROM cdf WHERE tb > 0 AND ta > 0 GROUP BY ALL
    )"""

KS_BY_FEATURE_SQL = f"""
WITH {_SIDES},{_KS}
SELECT * FROM ks
"""

_PSI = """
    b AS (SELECT v.model, v.feature, v.base, v.value, cuts, len(cuts) AS m FROM v JOIN cuts USING (model, feature)),
    binned AS (
        SELECT model, feature, base, CASE WHEN m >= 3 AND value >= cuts[1] AND value <= cuts[m]
                                          THEN len(list_filter(cuts[2:m - 1], lambda x: x <= value)) END AS bin
        FROM b
    ),
    counts AS (SELECT model, feature, bin, count(*) FILTER (base) AS nb, count(*) FILTER (NOT base) AS na
               FROM binned WHERE bin IS NOT NULL GROUP BY ALL),
    tot AS (SELECT model, feature, sum(nb) AS tb, sum(na) AS ta FROM counts GROUP BY ALL),
    terms AS (
        SELECT model, feature,
               (greatest(na / greatest(ta, 1), 1e-6) - greatest(nb / greatest(tb, 1), 1e-6))
               * ln(greatest(na / greatest(ta, 1), 1e-6) / greatest(nb / greatest(tb, 1), 1e-6)) AS t
        FROM counts JOIN tot USING (model, feature)
    ),
    sides AS (
        SELECT model, feature, count(*) FILTER (base) AS n_base, count(*) FILTER (NOT base) AS n_batch,
               count(*) FILTER (NOT base AND (value < cuts[1] OR value > cuts[m])) AS n_out_of_range, max(m) AS m
        FROM b GROUP BY ALL
    ),
    psi AS (
        SELECT s.model, s.feature, s.n_base, s.n_batch, (s.m - 1)::INTEGER AS n_bins, s.n_out_of_range,
               CASE WHEN s.m < 3 THEN 0.0 ELSE coalesce(sum(t.t), 0.0) END AS psi
        FROM sides s LEFT JOIN terms t USING (model, feature)
        WHERE s.n_base > 0 AND s.n_batch > 0
        GROUP BY s.model, s.feature, s.n_base, s.n_batch, s.m, s.n_out_of_range
    )"""

PSI_BY_FEATURE_SQL = f"""
WITH {_SIDES},{_CUTS},{_PSI}
SELECT * FROM psi
"""

DRIFT_CHECK_SQL = f"""
WITH {_SIDES},{_CUTS},{_PSI},{_KS},
rows AS (SELECT model, count(*) FILTER (observed_ts < TIMESTAMPTZ '2026-11-24 00:00:00+00') AS n_base,
                count(*) FILTER (observed_ts >= TIMESTAMPTZ '2026-11-24 00:00:00+00') AS n_batch
         FROM d GROUP BY model),
means AS (SELECT model, avg(ks) AS ks_mean, avg(psi) AS psi_mean FROM ks JOIN psi USING (model, feature) GROUP BY model)
SELECT r.model, r.n_base, r.n_batch, m.ks_mean, m.psi_mean,
       coalesce(m.ks_mean >= 0.15 OR m.psi_mean >= 0.25, false) AS drift_detected
FROM rows r LEFT JOIN means m USING (model)
WHERE r.n_base > 0 AND r.n_batch > 0
"""

BIN_COUNTS_SQL = f"""
WITH {_SIDES},{_CUTS},{_PSI},
slots AS (
    SELECT model, feature, i, cuts FROM (SELECT model, feature, cuts, unnest(range(1, len(cuts))) AS i FROM cuts WHERE len(cuts) >= 3)
)
SELECT s.model, s.feature, (s.i - 1)::INTEGER AS bin, s.cuts[s.i] AS lo, s.cuts[s.i + 1] AS hi,
       coalesce(c.nb, 0) AS n_base, coalesce(c.na, 0) AS n_batch
FROM slots s LEFT JOIN counts c ON c.model = s.model AND c.feature = s.feature AND c.bin = s.i - 1
"""

FREQUENT_VALUES_SQL = f"""
WITH rows AS (SELECT DISTINCT ON (row_id) * FROM labelled_rows),
long AS (
    SELECT model, feature, value + 0.0 AS value
    FROM (UNPIVOT (SELECT model, {", ".join(f"f{i}" for i in range(20))} FROM rows) ON COLUMNS(* EXCLUDE model) INTO NAME feature VALUE value)
    WHERE value::VARCHAR <> 'nan'),
counts AS (SELECT model, feature, value, count(*) AS n, sum(count(*)) OVER (PARTITION BY model, feature) AS total
           FROM long GROUP BY model, feature, value)
SELECT model, feature, row_number() OVER (PARTITION BY model, feature ORDER BY n DESC, value)::INT AS rank, value, n,
       n / total AS share
FROM counts QUALIFY rank <= 10
"""

COLUMN_PROFILE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM labelled_rows),
w AS (SELECT model, {_F} FROM d),
long AS (FROM w UNPIVOT INCLUDE NULLS (value FOR feature IN ({_F}))),
x AS (SELECT model, feature, value,
             CASE WHEN value IS NOT NULL AND NOT (lower(value::VARCHAR) LIKE '%nan%') THEN value END AS x FROM long)
SELECT model, feature, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (lower(value::VARCHAR) LIKE '%nan%') AS n_nan,
       min(x) AS min, max(x) AS max, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       count(DISTINCT x) AS n_distinct
FROM x GROUP BY model, feature
"""

WASSERSTEIN_BY_FEATURE_SQL = f"""
WITH {_SIDES},{_KS},
steps AS (
    SELECT *, lead(value) OVER (PARTITION BY model, feature ORDER BY value) AS next_value FROM cdf
    WHERE tb > 0 AND ta > 0
),
w AS (
    SELECT model, feature, max(tb)::BIGINT AS n_base, max(ta)::BIGINT AS n_batch,
           sum(abs(cb / tb - ca / ta) * coalesce(next_value - value, 0)) AS w1
    FROM steps GROUP BY ALL
),
s AS (SELECT model, feature, stddev_pop(value) AS std_base FROM v WHERE base GROUP BY ALL)
SELECT w.model, w.feature, n_base, n_batch, w1, std_base, w1 / greatest(std_base, 0.001) AS score,
       w1 / greatest(std_base, 0.001) >= 0.1 AS drifted
FROM w JOIN s USING (model, feature)
"""

_EVEN = ", ".join(f"'{f}'" for i, f in enumerate(FEATURES) if i % 2 == 0)

SIMULATED_DRIFT_CHECK_SQL = f"""
WITH
    d AS (SELECT DISTINCT * FROM labelled_rows WHERE observed_ts < TIMESTAMPTZ '2026-11-24 00:00:00+00'),
    long AS (UNPIVOT (SELECT row_id, model, {_F} FROM d) ON {_F} INTO NAME feature VALUE value),
    clean AS (SELECT model, feature, value FROM long WHERE value IS NOT NULL AND NOT (lower(value::VARCHAR) LIKE '%nan%')),
    v AS (
        SELECT model, feature, true AS base, value FROM clean
        UNION ALL
        SELECT model, feature, false AS base, CASE WHEN feature IN ({_EVEN}) THEN value + 0.7 ELSE value END FROM clean
    ),{_CUTS},{_PSI},{_KS},
rows AS (SELECT model, count(*) AS n FROM d GROUP BY model),
means AS (SELECT model, avg(ks) AS ks_mean, avg(psi) AS psi_mean FROM ks JOIN psi USING (model, feature) GROUP BY model)
SELECT r.model, r.n AS n_base, r.n AS n_batch, m.ks_mean, m.psi_mean, m.ks_mean >= 0.15 OR m.psi_mean >= 0.25 AS drift_detected
FROM rows r JOIN means m USING (model)
"""

DAILY_DRIFT_SQL = f"""
WITH
    d AS (SELECT DISTINCT * FROM labelled_rows),
    r AS (SELECT *, observed_ts < TIMESTAMPTZ '2026-11-24 00:00:00+00' AS base,
                 ('1970-01-01'::DATE + (epoch_us(observed_ts) // 86400000000)::INTEGER) AS day FROM d),
    long AS (UNPIVOT (SELECT model, base, day, {_F} FROM r) ON {_F} INTO NAME feature VALUE value),
    v AS (SELECT model, feature, base, day, value FROM long
          WHERE value IS NOT NULL AND NOT (lower(value::VARCHAR) LIKE '%nan%')),{_CUTS},
    days AS (SELECT model, day, count(*) AS n_batch FROM r WHERE NOT base GROUP BY ALL),
    models AS (SELECT DISTINCT model FROM r WHERE base),
    c AS (
        SELECT model, dd.day, feature, value, count(*) AS nb, 0 AS na
        FROM v JOIN (SELECT model, day FROM days) dd USING (model) WHERE v.base GROUP BY ALL
        UNION ALL
        SELECT model, day, feature, value, 0 AS nb, count(*) AS na FROM v WHERE NOT base GROUP BY ALL
    ),
    c2 AS (SELECT model, day, feature, value, sum(nb) AS nb, sum(na) AS na FROM c GROUP BY ALL),
    cdf AS (
        SELECT *, sum(nb) OVER w AS cb, sum(na) OVER w AS ca,
               sum(nb) OVER (PARTITION BY model, day, feature) AS tb, sum(na) OVER (PARTITION BY model, day, feature) AS ta
        FROM c2 WINDOW w AS (PARTITION BY model, day, feature ORDER BY value ROWS UNBOUNDED PRECEDING)
    ),
    ks AS (SELECT model, day, feature, max(abs(cb / tb - ca / ta)) AS ks FROM cdf WHERE tb > 0 AND ta > 0 GROUP BY ALL),
    b AS (SELECT v.*, cuts, len(cuts) AS m FROM v JOIN cuts USING (model, feature)),
    binned AS (
        SELECT model, feature, base, day, CASE WHEN m >= 3 AND value >= cuts[1] AND value <= cuts[m]
                                               THEN len(list_filter(cuts[2:m - 1], lambda x: x <= value)) END AS bin, m
        FROM b
    ),
    base_bins AS (SELECT model, feature, bin, count(*) AS nb FROM binned WHERE base AND bin IS NOT NULL GROUP BY ALL),
    batch_bins AS (SELECT model, day, feature, bin, count(*) AS na FROM binned WHERE NOT base AND bin IS NOT NULL GROUP BY ALL),
    groups AS (SELECT model, day, feature, max(m) AS m FROM binned WHERE NOT base GROUP BY ALL),
    slots AS (SELECT model, day, feature, m, unnest(range(0, m - 1)) AS bin FROM groups WHERE m >= 3),
    filled AS (
        SELECT s.model, s.day, s.feature, coalesce(bb.nb, 0) AS nb, coalesce(ab.na, 0) AS na
        FROM slots s LEFT JOIN base_bins bb ON bb.model = s.model AND bb.feature = s.feature AND bb.bin = s.bin
        LEFT JOIN batch_bins ab ON ab.model = s.model AND ab.day = s.day AND ab.feature = s.feature AND ab.bin = s.bin
    ),
    shares AS (
        SELECT model, day, feature,
               greatest(nb / greatest(sum(nb) OVER g, 1), 1e-6) AS e, greatest(na / greatest(sum(na) OVER g, 1), 1e-6) AS a
        FROM filled WINDOW g AS (PARTITION BY model, day, feature)
    ),
    psi AS (
        SELECT g.model, g.day, g.feature, CASE WHEN g.m < 3 THEN 0.0 ELSE coalesce(sum((a - e) * ln(a / e)), 0.0) END AS psi
        FROM groups g LEFT JOIN shares s USING (model, day, feature)
        GROUP BY g.model, g.day, g.feature, g.m
    ),
    means AS (SELECT model, day, avg(ks) AS ks_mean, avg(psi) AS psi_mean FROM ks JOIN psi USING (model, day, feature) GROUP BY ALL)
SELECT dd.model, dd.day, dd.n_batch, m.ks_mean, m.psi_mean,
       coalesce(m.ks_mean >= 0.15 OR m.psi_mean >= 0.25, false) AS drift_detected
FROM days dd JOIN models USING (model) LEFT JOIN means m USING (model, day)
"""
