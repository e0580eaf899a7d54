"""Feature retrieval jobs over a table folder."""

from __future__ import annotations

from keelson.operators import features as FS
from keelson.sources.tables import read_table


def run_latest_features(spark, root):
    """The current feature row of every entity."""
    return FS.latest_features(read_table(spark, root, "feature_history"))


def run_point_in_time_features(spark, root):
    """Each outcome with its entity's features as of the outcome time, within one day."""
    return FS.point_in_time_features(read_table(spark, root, "outcome_events"), read_table(spark, root, "feature_history"))


# ----------------------------------------------------------------------------- reference SQL
# NaN is recognised through its text form: DuckDB may fold isnan() to false from
# Parquet statistics, which do not record NaN.
# DuckDB SQL over the same tables, stating what each job returns.

_FEATURE_COLUMNS = ", ".join(f"f{i}" for i in range(20))

LATEST_FEATURES_SQL = f"""
SELECT entity_id, event_ts, created_ts, {_FEATURE_COLUMNS}, target
FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY event_ts DESC, created_ts DESC) AS rn
    FROM (SELECT DISTINCT * FROM feature_history)
) WHERE rn = 1
"""

POINT_IN_TIME_FEATURES_SQL = f"""
WITH cand AS (
    SELECT o.outcome_id, h.event_ts AS feature_ts, h.created_ts, {", ".join(f"h.f{i}" for i in range(20))}, h.target,
           row_number() OVER (PARTITION BY o.outcome_id ORDER BY h.event_ts DESC, h.created_ts DESC) AS rn
    FROM outcome_events o
    JOIN (SELECT DISTINCT * FROM feature_history) h
      ON h.entity_id = o.entity_id AND h.event_ts <= o.label_ts AND h.event_ts >= o.label_ts - INTERVAL 1 DAY
)
SELECT o.outcome_id, o.entity_id, o.label_ts, o.outcome, c.feature_ts, c.created_ts,
       {", ".join(f"c.f{i}" for i in range(20))}, c.target
FROM outcome_events o LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c USING (outcome_id)
"""
