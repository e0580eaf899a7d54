"""Each job equals its DuckDB reference SQL on the sf0.01 tables (doubles to 6 places)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from keelson.plans import  registry

TABLES = ["served_requests", "labelled_rows", "feature_history", "outcome_events", "tracking_runs", "stage_events",
          "deployments", "rollout_ticks", "metric_samples", "scaler_params", "layer_weights"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1e6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def con(small):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small, t + '.parquet')}')")
    return c


def test_rollout_sql_covers_every_outcome(spark):
    import pandas as pd

    from keelson.operators.rollout import release_rollout

    t0 = dt.datetime(2026, 11, 3, 12, 0, tzinfo=dt.timezone.utc)
    cases = {
        "approved": ([True] * 5, True, True), "rejected": ([True] * 4 + [False], True, False),
        "in_progress": ([True, None, True], True, True), "blocked": ([True], False, True),
        "timed_out": ([True, False] + [False] * 31, True, True),
    }
    rows = [(rid, "m", 1, t0 + dt.timedelta(minutes=k), ok, s, ap)
            for rid, (flags, ok, ap) in cases.items() for k, s in enumerate(flags)]
    schema = "rollout_id string, model string, version int, ts timestamp, promote_ok boolean, stable boolean, approved boolean"
    ticks = spark.createDataFrame(rows, schema)
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    c.register("rollout_ticks", pd.DataFrame(rows, columns=[f.split()[0] for f in schema.split(", ")]))
    assert rows_of(release_rollout(ticks).collect()) == rows_of(c.sql(registry.RELEASE_ROLLOUT_SQL).fetchall())
