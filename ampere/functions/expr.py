"""Column expressions shared by the operators. All are JVM built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rate-group prefixes that mark a solar (net-metered) tariff.
SOLAR_PREFIXES = ("NEM", "SBP")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div0(a: str | Column, b: str | Column) -> Column:
    """a / b, or 0 when b is 0 or null or a is null."""
    return F.coalesce(F.try_divide(col(a), col(b)), F.lit(0.0))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clip(c: str | Column, lo: float | Column | None = None, hi: float | Column | None = None) -> Column:
    """Clip into [lo, hi]; a null input stays null."""
    c = col(c)
    out = c
    if lo is not None:
        out = F.when(out < lo, lo).otherwise(out)
    if hi is not None:
        out = F.when(out > hi, hi).otherwise(out)
    return F.when(c.isNull(), F.lit(None)).otherwise(out).cast("double")


def segment_of(rategroup: str | Column) -> Column:
    """SOLAR if the rate group starts with a solar prefix (case-sensitive), NONSOLAR otherwise, null for null."""
    rg = col(rategroup)
    is_solar = None
    for prefix in SOLAR_PREFIXES:
        cond = rg.startswith(prefix)
        is_solar = cond if is_solar is None else (is_solar | cond)
    return F.when(rg.isNull(), F.lit(None).cast("string")).when(is_solar, "SOLAR").otherwise("NONSOLAR")


def hour_index(ts: str | Column) -> Column:
    """Whole wall-clock hours since 1970-01-01 00:00 of a naive timestamp, independent of the session zone."""
    ts = col(ts)
    return (F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)).cast("long")


def add_hours(ts: str | Column, n: int | Column) -> Column:
    n = n if isinstance(n, Column) else F.lit(n)
    return F.timestamp_add("HOUR", n, col(ts))


def add_days(ts: str | Column, n: int | Column) -> Column:
    n = n if isinstance(n, Column) else F.lit(n)
    return F.timestamp_add("DAY", n, col(ts))


def ntz(value: str) -> Column:
    """A naive timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")


def weekday(ts: str | Column) -> Column:
    """Day of week with Monday = 0."""
    return F.weekday(col(ts))


def in_band(h: Column, start: int, end: int) -> Column:
    """h in [start, end), wrapping past midnight when start > end."""
    if start < end:
        return (h >= start) & (h < end)
    return (h >= start) | (h < end)


def flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0).cast("int")
