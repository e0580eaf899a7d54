"""Jobs record what they decide: runs, gauges, alerts, registry rows, written tables."""

from __future__ import annotations

import os

import pytest

from keelson.functions.exprs import steps_per_window
from keelson.plans import monitor, registry, serving
from keelson.sources.tables import Store, same_days


def test_drift_check_records_runs_gauges_and_alerts(spark, small, scratch):
    store = Store(spark, small, os.path.join(scratch, "tables"))
    labelled = spark.read.parquet(f"{small}/labelled_rows.parquet")
    summary = monitor.drift_check_job(spark, store, labelled).collect()
    runs = spark.read.parquet(store.appended_path("tracking_runs")).collect()
    assert sorted(r.tags["model"] for r in runs) == sorted(r.model for r in summary)
    for r in runs:
        s = next(x for x in summary if x.model == r.tags["model"])
        assert r.run_name == "drift_check" and r.tags["drift_detected"] == str(s.drift_detected)
        assert r.metrics["ks_mean"] == pytest.approx(s.ks_mean)
    gauges = spark.read.parquet(store.appended_path("metric_samples"))
    assert set(r.metric for r in gauges.collect()) == {"drift_ks_mean", "drift_psi_mean"}
    alerts = spark.read.parquet(store.appended_path("alerts")).collect() if any(s.drift_detected for s in summary) else []
    assert len(alerts) == sum(s.drift_detected for s in summary)


def test_promotion_appends_deployment_stage_and_alert_rows(spark, small, scratch):
    out = os.path.join(scratch, "tables")
    plan = registry.run_promote_canary(spark, small, out).filter("status = 'ok'").collect()
    store = Store(spark, small, out)
    deps = spark.read.parquet(store.appended_path("deployments")).collect()
    assert {(d.model, d.version, d.action) for d in deps} == {(p.model, p.publish_as, "promote") for p in plan}
    stages = spark.read.parquet(store.appended_path("stage_events")).collect()
    assert {(s.model, s.version) for s in stages if s.stage == "Production"} == {(p.model, p.registry_version) for p in plan}
    alerts = spark.read.parquet(store.appended_path("alerts")).collect()
    assert {a.title for a in alerts} == {"Promotion complete"}


def test_clean_log_merge_is_idempotent(spark, small, scratch):
    target = os.path.join(scratch, "clean")
    first = serving.run_dedupe_request_log(spark, small, target=target).count()
    serving.run_dedupe_request_log(spark, small, target=target)
    assert spark.read.parquet(target).count() == first
    assert spark.read.parquet(target).select("request_id").distinct().count() == first


def test_registered_runs_do_not_see_each_others_records(spark, small):
    first = sorted(registry.run_promote_canary(spark, small).collect())
    again = sorted(registry.run_promote_canary(spark, small).collect())
    back = sorted(registry.run_rollback_to_previous(spark, small).collect())
    assert first == again
    assert back == sorted(registry.run_rollback_to_previous(spark, small).collect())


def test_promotion_records_where_the_canary_came_from(spark, small, scratch):
    """Deployment numbers and registry versions differ here; model b was never registered."""
    root = os.path.join(scratch, "in")
    schema = {t: spark.read.parquet(f"{small}/{t}.parquet").schema for t in ("deployments", "stage_events", "tracking_runs")}

    def save(table, rows):
        full = [tuple(r.get(f.name) for f in schema[table].fields) for r in rows]
        spark.createDataFrame(full, schema[table]).write.parquet(f"{root}/{table}.parquet")

    save("deployments", [
        {"seq": 1, "model": "a", "route": "primary", "version": 1, "source_version": 4, "action": "promote"},
        {"seq": 2, "model": "a", "route": "canary", "version": 2, "source_version": 7, "action": "publish_canary"},
        {"seq": 3, "model": "b", "route": "canary", "version": 5, "source_version": 9, "action": "publish_canary"},
    ])
    save("stage_events", [{"seq": 4, "model": "a", "version": 7, "run_id": "r7", "stage": "Staging"}])
    save("tracking_runs", [])
    out = os.path.join(scratch, "out")
    registry.run_promote_canary(spark, root, out).collect()
    store = Store(spark, root, out)
    promoted = spark.read.parquet(store.appended_path("deployments")).collect()
    assert sorted((d.model, d.version, d.source_version) for d in promoted) == [("a", 2, 7), ("b", 5, 9)]
    events = spark.read.parquet(store.appended_path("stage_events")).collect()
    assert [(e.model, e.version, e.stage) for e in events] == [("a", 7, "Production")]


def test_merge_reads_only_the_days_of_its_rows(spark, scratch):
    target = os.path.join(scratch, "clean")
    days = spark.sql("SELECT id AS request_id, timestamp'2024-01-01 12:00:00' + make_dt_interval(id) AS ts FROM range(5)")
    assert serving.merge_clean_log(spark, days, target).count() == 5
    again = days.filter("request_id = 2").unionByName(spark.sql("SELECT 9L AS request_id, timestamp'2024-01-03 01:00:00' AS ts"))
    assert [r.request_id for r in serving.merge_clean_log(spark, again, target).collect()] == [9]
    assert spark.read.parquet(target).count() == 6
    read = same_days(spark.read.parquet(target), spark.sql("SELECT date'2024-01-03' AS day"))
    assert {r.request_id for r in read.collect()} == {2, 9}
    scan = read._jdf.queryExecution().executedPlan().toString()
    assert "2024-01-03" in scan.split("PartitionFilters:")[1].split("]")[0] or "19725" in scan.split("PartitionFilters:")[1]


def test_windows_must_be_whole_numbers_of_slides():
    assert steps_per_window(300, 60) == 5
    for size, slide in ((300, 70), (60, 300), (300, 0)):
        with pytest.raises(ValueError):
            steps_per_window(size, slide)
