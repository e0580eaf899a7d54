"""Registry, run log and feature retrieval against brute-force pandas versions."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from keelson.operators import history as H
from keelson.sources.tables import read_table


def test_current_stages_match_pandas(spark, small):
    ev = read_table(spark, small, "stage_events")
    got = {(r.model, r.version): (r.stage, r.is_latest) for r in H.current_stages(ev).collect()}
    pdf = ev.toPandas().sort_values("seq").groupby(["model", "version"]).tail(1)
    pdf["stage"] = pdf["stage"].str.strip().str.lower().map(
        {"none": "None", "staging": "Staging", "production": "Production", "archived": "Archived"})
    top = pdf.groupby(["model", "stage"])["version"].transform("max")
    for (_, r), t in zip(pdf.iterrows(), top):
        assert got[(r.model, r.version)] == (r.stage, r.version == t)


def test_stage_durations_cover_every_event(spark, small):
    ev = read_table(spark, small, "stage_events")
    d = H.stage_durations(ev).toPandas()
    assert d.groupby(["model", "version"])["left_ts"].apply(lambda s: s.isna().sum()).eq(1).all()
    assert (d["seconds"].dropna() >= 0).all()


def test_recent_runs_top_k(spark, small):
    runs = read_table(spark, small, "tracking_runs")
    out = H.recent_runs(runs, k=5).toPandas()
    assert out.groupby("experiment")["rank"].max().le(5).all()
    pdf = runs.toPandas().sort_values(["start_time", "run_id"], ascending=[False, True])
    for exp, g in out.groupby("experiment"):
        assert list(g.sort_values("rank")["run_id"]) == list(pdf[pdf.experiment == exp]["run_id"][:5])


def test_compare_runs_null_and_nan_rules(spark):
    rows = [("a", "e", "keras_tabular", dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc), None, "FINISHED",
             {"lr": "0.1", "x": "1"}, {"auc": float("nan"), "acc": 0.5}, {}),
            ("b", "e", "keras_tabular", dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc), None, "FINISHED",
             {"lr": "0.1 "}, {"auc": float("nan"), "acc": 0.6}, {})]
    runs = spark.createDataFrame(rows, "run_id string, experiment string, run_name string, start_time timestamp, "
                                       "end_time timestamp, status string, params map<string,string>, "
                                       "metrics map<string,double>, tags map<string,string>")
    out = {(r.kind, r.name): r.differs for r in H.compare_runs(runs).collect()}
    assert out == {("param", "lr"): True, ("param", "x"): True, ("metric", "auc"): False, ("metric", "acc"): True}
