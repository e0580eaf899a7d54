"""The release rules replayed over traffic, against a plain reading of the gates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from keelson.operators.backtest import Event, judge, wait_for_steps
from keelson.plans import monitor, registry, serving
from keelson.sources.tables import read_table

MINUTE = timedelta(minutes=1)


def test_a_promotion_changes_what_later_hours_judge():
    ready = {"gates_ok": True, "completed": True}
    events = [
        Event(0, "serve", 1, 0.90),
        Event(1, "publish", 2, 0.80), Event(2, "hour", **ready, ended=3),            # AUC too low beside version 1
        Event(3, "publish", 3, 0.95), Event(4, "hour", **ready, ended=7),            # promoted at 7
        Event(5, "publish", 4, 0.91), Event(6, "hour", **ready, ended=9),            # the rollout still runs
        Event(7, "hour", **ready, ended=9),                                          # 0.91 loses to 0.95, not to 0.90
        Event(8, "publish", 5, None), Event(9, "hour", gates_ok=True, ended=11),     # no stable traffic
        Event(11, "hour", **ready, ended=12, rollback=True), Event(13, "hour", **ready, ended=14),
        Event(14, "publish", 3, 0.95), Event(15, "hour", **ready, ended=16),         # already in production
    ]
    assert list(judge(events)) == [
        (2, 2, 1, "held", 2), (4, 3, 1, "promoted", 7), (7, 4, 3, "held", 7),
        (9, 5, 3, "timed_out", 11), (11, 5, 3, "rolled_back", 12),
    ]


def test_without_production_nothing_is_rolled_back():
    events = [Event(0, "hour", True, 0.5), Event(1, "publish", 1, 0.5), Event(2, "hour", gates_ok=True, completed=True, ended=3, rollback=True)]
    assert list(judge(events)) == [(2, 1, None, "promoted", 3)]


def test_waits_follow_one_another(spark):
    cases = [([0, 1, 2, 3], (3, True)), ([30, 61, 92, 123], (123, True)), ([31], (30, False)), ([], (30, False)),
             ([5, 6, 50], (37, False)), ([0, 1, 2], (33, False))]
    rows = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(cases)], "i int, m array<int>")
    got = {r["i"]: (r["w"]["at"], r["w"]["completed"]) for r in rows.select("i", wait_for_steps(F.col("m")).alias("w")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def plain_backtest(spark, folder):
    """The same decisions, hour by hour, looked up in the tables of the single gates."""
    gate = {(r["model"], r["window_start"] + 5 * MINUTE): r for r in serving.run_promotion_gate(spark, folder).collect()}
    stable = {(r["model"], r["window_start"] + 15 * MINUTE) for r in serving.run_stability_gate(spark, folder).filter("stable").collect()}
    back = {(r["model"], r["window_start"]): r["rollback"] for r in serving.run_rollback_gate(spark, folder).collect()}
    releases = read_table(spark, folder, "deployments").orderBy("ts", "seq").collect()
    runs = {r["run_id"]: r["metrics"].get("test_auc") for r in read_table(spark, folder, "tracking_runs").collect()}
    auc = {(r["model"], r["version"]): runs.get(r["run_id"]) for r in read_table(spark, folder, "stage_events").orderBy("seq").collect()}
    since = dict(read_table(spark, folder, "served_requests").groupBy("model").agg(F.min("ts")).collect())
    out = []
    for model, first in since.items():
        own = [r for r in releases if r["model"] == model]
        served = [r["source_version"] for r in own if r["route"].strip().lower() == "primary" and r["ts"] < first]
        production, done, free = served[-1] if served else None, set(), first
        for hour in sorted(h for m, h in gate if m == model and h.minute == 0):
            canaries = [r["source_version"] for r in own if r["action"] == "publish_canary" and r["ts"] < hour]
            if not canaries or canaries[-1] == production or canaries[-1] in done or hour < free:
                continue
            candidate, g, at, outcome = canaries[-1], gate[model, hour], hour, None
            a, b = auc.get((model, candidate)), auc.get((model, production))
            if not (g["traffic_ok"] and g["latency_ok"] and g["error_ok"]) or (a is not None and b is not None and a - b < -0.005):
                outcome = "held"
            for step in range(4 if outcome is None else 0):
                start = at + MINUTE if step else at
                at = next((start + i * MINUTE for i in range(31) if (model, start + i * MINUTE) in stable), None)
                if at is None:
                    at, outcome = start + 30 * MINUTE, "timed_out"
                    break
            if outcome is None:
                while at.minute % 5:
                    at += MINUTE
                outcome = "rolled_back" if back.get((model, at)) and production is not None else "promoted"
                at += 5 * MINUTE
                done.add(candidate)
            out.append((model, hour, candidate, production, outcome, at))
            free, production = at, candidate if outcome == "promoted" else production
    return out


def test_backtest_equals_a_plain_reading_of_the_gates(spark, small):
    got = [tuple(r) for r in registry.run_release_policy_backtest(spark, small).collect()]
    want = plain_backtest(spark, small)
    assert want and sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_hourly_cycle_orders_retraining_once_a_day_and_only_with_enough_rows(spark, small):
    cycle = monitor.hourly_release_cycle(spark, small, min_rows=14).toPandas()
    assert not cycle.duplicated(["model", "hour"]).any()
    ordered = cycle[cycle["retrain"]]
    assert len(ordered) and (ordered["n_batch"] >= 14).all() and (ordered["hour"].dt.hour == 0).all()
    assert cycle["n_batch"].lt(14).any()
    decided = {tuple(r) for r in registry.run_release_policy_backtest(spark, small).select("model", "hour", "outcome").collect()}
    judged = cycle[cycle["outcome"].notna()]
    assert set(judged[["model", "hour", "outcome"]].itertuples(index=False, name=None)) == decided
    assert (cycle["promoted"] == (cycle["outcome"] == "promoted")).all()
