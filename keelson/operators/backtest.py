"""The release rules replayed over logged traffic.

At each whole hour a model's newest canary version is judged by the promotion gate. If it
passes, the rollout waits for stable traffic before each of its steps, and the rollback
gate decides at the end. A promotion puts the version into production, against which later
hours compare.

Only that last part depends on earlier decisions. Where a rollout started at some hour
would end is read off the gates alone, for all models and hours in parallel. What is left
to replay in order is one short row per model and hour.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.exprs import MICROS_PER_SECOND, epoch_micros, floor_time, norm_route
from keelson.operators import release as R
from keelson.operators.rollout import STEPS
from keelson.sources.tables import written_once

GATE_S, STABLE_S = 300, 900
WAIT_MINUTES = 30
#: Minutes after its start in which a rollout can still be waiting.
LONGEST = len(STEPS) * (WAIT_MINUTES + 1)
SCHEMA = "model string, hour long, candidate int, production int, outcome string, decided long"


def gate_history(requests: DataFrame) -> DataFrame:
    """For each model and hour with a promotion gate: how a rollout started then would go.

    ``gates_ok`` tells whether the gate's criteria other than AUC hold, ``completed``
    whether all waits found stable traffic, ``ended`` when the last wait ended, and
    ``rollback`` what the rollback gate says then. ``requests`` has one row per request.
    The log is counted once, by minute; all gates are sums of those counts.
    """
    minutes = written_once(R.route_window_counts(requests, 60), "minute-counts")
    gates = written_once(R.gate_inputs(R.sum_steps(minutes, GATE_S, GATE_S), GATE_S), "gate-inputs")
    stable = R.stability_criteria(R.gate_inputs(R.sum_steps(minutes, STABLE_S, 60), STABLE_S)).filter("stable")
    hours = R.promotion_criteria(gates).select(
        "model", _later("window_start", GATE_S).alias("hour"), F.col("promote").alias("gates_ok")
    ).filter(F.col("hour") == floor_time("hour", 3600))
    waits = hours.join(stable_minutes(stable.select("model", _later("window_start", STABLE_S).alias("ts"))),
                       ["model", "hour"], "left").withColumn("_w", wait_for_steps(F.coalesce("minutes", F.array().cast("array<int>"))))
    ended = _later("hour", F.col("_w.at").cast("long") * 60)
    waits = waits.select("model", "hour", "gates_ok", F.col("_w.completed").alias("completed"), ended.alias("ended"))
    check = floor_time(_later("ended", GATE_S - 60), GATE_S)
    back = R.rollback_criteria(gates).select("model", F.col("window_start").alias("_check"), "rollback")
    return waits.withColumn("_check", check).join(back, ["model", "_check"], "left").select(
        "model", "hour", "gates_ok", "completed",
        F.when(F.col("completed"), _later("_check", GATE_S)).otherwise(F.col("ended")).alias("ended"),
        F.coalesce("rollback", F.lit(False)).alias("rollback"),
    )


def _later(ts: str | Column, seconds: int | Column) -> Column:
    return F.timestamp_micros(epoch_micros(ts) + seconds * F.lit(MICROS_PER_SECOND).cast("long"))


def stable_minutes(stable: DataFrame) -> DataFrame:
    """(model, hour, minutes): the stable minutes within reach of a rollout started at ``hour``,
    counted from it. ``stable`` has (model, ts); an hour has ``LONGEST`` of them at most."""
    back = F.explode(F.sequence(F.lit(0), F.lit(LONGEST // 60))).alias("_back")
    near = stable.select("model", "ts", back).withColumn(
        "hour", _later(floor_time("ts", 3600), F.col("_back").cast("long") * -3600))
    minute = F.floor((epoch_micros("ts") - epoch_micros("hour")) / F.lit(60 * MICROS_PER_SECOND)).cast("int")
    return near.withColumn("_minute", minute).filter(F.col("_minute") < LONGEST).groupBy("model", "hour").agg(
        F.collect_set("_minute").alias("minutes"))


def wait_for_steps(minutes: Column) -> Column:
    """(at, completed) of a rollout's waits, one after another from minute 0.

    A wait ends at the first stable minute; without one for ``WAIT_MINUTES`` the rollout
    times out. The next wait starts a minute later.
    """
    def wait(so_far, _):
        start = F.when(so_far["at"] < 0, F.lit(0)).otherwise(so_far["at"] + 1)
        found = F.array_min(F.filter(minutes, lambda m: (m >= start) & (m <= start + WAIT_MINUTES)))
        after = F.struct(F.coalesce(found, start + WAIT_MINUTES).alias("at"), found.isNotNull().alias("completed"))
        return F.when(so_far["completed"], after).otherwise(so_far)

    begin = F.struct(F.lit(-1).alias("at"), F.lit(True).alias("completed"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(len(STEPS))), begin, wait)


class Event(NamedTuple):
    """A version that is served or published (``version``, ``auc``), or an hour to judge."""

    ts: int
    kind: str
    version: int | None = None
    auc: float | None = None
    gates_ok: bool = False
    completed: bool = False
    ended: int = 0
    rollback: bool = False


def judge(events: Iterable[Event]) -> Iterator[tuple[int, int, int | None, str, int]]:
    """(hour, candidate, production, outcome, decided) of one model's events in order of time."""
    production = candidate = None
    finished, free_from = set(), None
    for e in events:
        if e.kind == "serve":
            production = e
        elif e.kind == "publish":
            candidate = e
        elif candidate and candidate.version not in finished and (free_from is None or e.ts >= free_from):
            serving = production.version if production else None
            if candidate.version == serving:
                continue
            aucs = (candidate.auc, production.auc if production else None)
            worse = None not in aucs and not aucs[0] - aucs[1] >= R.AUC_DELTA_MIN
            if worse or not e.gates_ok:
                outcome, free_from = "held", e.ts
            elif not e.completed:
                outcome, free_from = "timed_out", e.ended
            else:
                outcome, free_from = "rolled_back" if e.rollback and production else "promoted", e.ended
                finished.add(candidate.version)
            yield e.ts, candidate.version, serving, outcome, free_from
            if outcome == "promoted":
                production = candidate


def release_backtest(gates: DataFrame, deployments: DataFrame, aucs: DataFrame, since: DataFrame) -> DataFrame:
    """One row per model and hour at which a canary version was judged.

    ``gates`` is :func:`gate_history`, ``aucs`` has (model, version, test_auc) and
    ``since`` (model, since) the start of each model's log. Production starts as the version
    last deployed to the primary route before that. Approval is taken as given. A version
    that was promoted or rolled back isn't tried again; one that was held or timed out is.
    """
    releases = deployments.select("model", "ts", "seq", "action", norm_route("route").alias("route"),
                                  F.col("source_version").alias("version")).join(aucs, ["model", "version"], "left")
    first = releases.join(since, "model").filter((F.col("route") == "primary") & (F.col("ts") < F.col("since"))).groupBy(
        "model").agg(F.max_by(F.struct("version", "test_auc"), F.struct("ts", "seq")).alias("_r"))
    # an hour comes before what is published at that very moment
    events = first.selectExpr("model", "-9223372036854775808 AS ts", "0L AS turn", "'serve' AS kind", "_r.version", "_r.test_auc AS auc")
    events = events.unionByName(releases.filter("action = 'publish_canary'").selectExpr(
        "model", "unix_micros(ts) AS ts", "seq + 1 AS turn", "'publish' AS kind", "version", "test_auc AS auc"))
    events = events.unionByName(gates.selectExpr(
        "model", "unix_micros(hour) AS ts", "-1L AS turn", "'hour' AS kind", "gates_ok", "completed",
        "unix_micros(ended) AS ended", "rollback"), allowMissingColumns=True)

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["ts", "turn"]).astype(object)
        rows = rows.where(rows.notna(), None)
        out = pd.DataFrame(judge(map(Event._make, rows[list(Event._fields)].itertuples(index=False))),
                           columns=["hour", "candidate", "production", "outcome", "decided"])
        out["production"] = out["production"].astype("Int32")
        out.insert(0, "model", rows["model"].iloc[0])
        return out

    return events.groupBy("model").applyInPandas(replay, SCHEMA).select(
        "model", F.timestamp_micros("hour").alias("hour"), "candidate", "production", "outcome",
        F.timestamp_micros("decided").alias("decided_ts"))
