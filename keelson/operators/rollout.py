"""Staged canary rollouts replayed tick by tick.

A rollout passes its promotion gate on its first tick, then waits for stability
before each of the 10, 25, 50 and 100 percent steps, then asks for approval. A wait
starting at tick time s is met by the first tick in [s, s + 30 minutes] whose
``stable`` is true (NULL counts false); the next wait starts at the following tick.
A tick beyond s + 30 minutes while waiting ends the rollout as timed out.

The same step function drives the batch replay (``applyInPandas`` per rollout)
and the streaming tracker (``applyInPandasWithState``), so both give one answer.
A rollout's ticks are bounded by its duration (one per minute), so one group
never grows with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

STEPS = (10, 25, 50, 100)
WAIT_LIMIT_US = 30 * 60 * 1_000_000

OUTPUT_SCHEMA = "rollout_id string, model string, version int, state string, percent int, decided_ts timestamp"


@dataclass
class RolloutState:
    model: str | None = None
    version: int | None = None
    phase: int = -1  # -1 before the first tick; 0..3 waiting for step k; 4 awaiting approval
    wait_start_us: int | None = None
    percent: int = 0
    state: str = "in_progress"
    decided_us: int | None = None
    last_us: int | None = None


def advance(st: RolloutState, ts_us: int, model, version, promote_ok, stable, approved) -> RolloutState:
    """Applies one tick (ticks must arrive in time order, each once)."""
    if st.state != "in_progress":
        return st
    if st.last_us is not None and ts_us <= st.last_us:
        return st
    st.last_us = ts_us
    if st.phase == -1:
        st.model, st.version = model, version
        if not bool(promote_ok):
            st.state, st.decided_us = "blocked", ts_us
            return st
        st.phase, st.wait_start_us = 0, ts_us
    if st.phase < len(STEPS):
        if st.wait_start_us is None:
            st.wait_start_us = ts_us
        if ts_us > st.wait_start_us + WAIT_LIMIT_US:
            st.state, st.decided_us = "timed_out", ts_us
            return st
        if stable is True or (stable is not None and not pd.isna(stable) and bool(stable)):
            st.percent = STEPS[st.phase]
            st.phase += 1
            st.wait_start_us = None
        return st
    st.state = "approved" if bool(approved) else "rejected"
    st.decided_us = ts_us
    return st


def _micros(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def replay(rollout_id: str, ticks: pd.DataFrame, st: RolloutState | None = None) -> RolloutState:
    st = st or RolloutState()
    ticks = ticks.drop_duplicates(subset=["ts"]).sort_values("ts", kind="stable")
    for row in ticks.itertuples(index=False):
        st = advance(st, _micros(row.ts), row.model, row.version, row.promote_ok, row.stable, row.approved)
    return st


def result_row(rollout_id: str, st: RolloutState) -> dict:
    decided = pd.Timestamp(st.decided_us * 1000, tz="UTC") if st.decided_us is not None else None
    return {
        "rollout_id": rollout_id, "model": st.model, "version": st.version, "state": st.state,
        "percent": st.percent, "decided_ts": decided,
    }


def release_rollout(ticks: DataFrame) -> DataFrame:
    """Where every rollout ended, from its de-duplicated ticks."""
    cols = ["rollout_id", "model", "version", "ts", "promote_ok", "stable", "approved"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rid = pdf["rollout_id"].iloc[0]
        st = replay(rid, pdf)
        out = pd.DataFrame([result_row(rid, st)])
        out["decided_ts"] = pd.to_datetime(out["decided_ts"], utc=True)
        return out

    return ticks.select(*cols).dropDuplicates(["rollout_id", "ts"]).groupBy("rollout_id").applyInPandas(
        run, OUTPUT_SCHEMA
    )
