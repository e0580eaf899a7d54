"""Column expressions shared by the operators.

Everything here builds plain ``pyspark.sql.functions`` expressions, so it stays
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The model inputs, in the order the network reads them.
FEATURES = [f"f{i}" for i in range(20)]

#: Upper bounds of the serving latency histogram, in milliseconds; +Inf follows.
LATENCY_BOUNDS = [5.0, 10.0, 25.0, 50.0, 100.0, 200.0, 500.0, 1000.0]

#: Registry stage names, as written in normalised output.
STAGES = ["None", "Staging", "Production", "Archived"]

MICROS_PER_SECOND = 1_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_route(c: str | Column = "route") -> Column:
    """Route label trimmed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(col_(c)))


def norm_stage(c: str | Column = "stage") -> Column:
    """Registry stage compared trimmed and case-insensitive, written in canonical case."""
    low = F.lower(F.trim(col_(c)))
    expr = F.lit(None).cast("string")
    for name in reversed(STAGES):
        expr = F.when(low == name.lower(), F.lit(name)).otherwise(expr)
    return expr


def is_number(c: str | Column) -> Column:
    """True when the double value is neither NULL nor NaN."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def clean_number(c: str | Column) -> Column:
    """The value, with NaN turned into NULL so aggregates skip it."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def key_bucket(key: str | Column, seed: int | str, modulus: int = 100) -> Column:
    """Repeatable bucket of a key: first 8 hex digits of md5('seed:key'), modulo ``modulus``.

    It depends only on the key, so it is the same under retries, repartitioning
    and reruns, and any SQL engine with md5 reproduces it.
    """
    text = F.concat(F.lit(f"{seed}:"), col_(key).cast("string"))
    return F.pmod(key_hash(text), F.lit(modulus)).cast("int")


def key_hash(text: Column) -> Column:
    """Integer value of the first 8 hex digits of md5(text)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col_(ts))


def floor_time(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``; independent of session time zone."""
    step = seconds * MICROS_PER_SECOND
    m = epoch_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(step)))


def steps_per_window(size_s: int, slide_s: int) -> int:
    """How many slides make a window; a window must be a whole number of them."""
    if slide_s <= 0 or size_s < slide_s or size_s % slide_s:
        raise ValueError(f"a window of {size_s} s is not a multiple of its slide of {slide_s} s")
    return size_s // slide_s


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(epoch_micros(ts) / F.lit(86400 * MICROS_PER_SECOND))
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def cumulative_counts(latency: str | Column, bounds=LATENCY_BOUNDS) -> list[Column]:
    """One ``count_if(latency <= bound)`` per histogram bound, then the +Inf count."""
    lat = col_(latency)
    cols = [F.count_if(lat <= F.lit(b)) for b in bounds]
    cols.append(F.count(lat))
    return cols


def bucket_quantile(q: float, buckets: str | Column, bounds=LATENCY_BOUNDS) -> Column:
    """Quantile interpolated inside cumulative histogram buckets.

    ``buckets`` is the array of cumulative counts for ``bounds`` followed by +Inf.
    rank = q * total; the first bucket whose cumulative count reaches the rank gives
    ``lo + (hi - lo) * (rank - below) / in_bucket`` (first lo is 0); reaching it only in
    +Inf returns the last finite bound; an empty histogram is NULL.
    """
    b = col_(buckets).cast("array<double>")
    total = F.element_at(b, -1)
    rank = F.lit(float(q)) * total
    uppers = F.array(*[F.lit(float(x)) for x in bounds])
    lowers = F.array(*[F.lit(float(x)) for x in [0.0] + list(bounds[:-1])])
    n_finite = len(bounds)
    # 1-based position of the first bucket reaching the rank, 0 when none does
    idx = F.array_position(F.transform(b, lambda c: c >= rank), F.lit(True)).cast("int")
    hi = F.try_element_at(uppers, idx)
    lo = F.try_element_at(lowers, idx)
    below = F.when(idx > 1, F.try_element_at(b, F.greatest(idx - 1, F.lit(1)))).otherwise(F.lit(0.0))
    here = F.try_element_at(b, F.greatest(idx, F.lit(1))) - below
    inside = lo + (hi - lo) * F.try_divide(rank - below, here)
    return (
        F.when(total.isNull() | (total <= 0), F.lit(None).cast("double"))
        .when(idx > n_finite, F.lit(float(bounds[-1])))
        .when(idx == 0, F.lit(float(bounds[-1])))
        .when(here <= 0, hi)
        .otherwise(inside)
    )
