"""Aggregate expressions for point-forecast accuracy. Use them inside one ``groupBy().agg``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _e(y: Column, p: Column) -> Column:
    return y - p


def rmse(y: Column, p: Column) -> Column:
    e = _e(y, p)
    return F.sqrt(F.avg(e * e))


def mae(y: Column, p: Column) -> Column:
    return F.avg(F.abs(_e(y, p)))


def r2(y: Column, p: Column) -> Column:
    """1 - mean(e^2) / population variance of y; null when the variance is 0."""
    e = _e(y, p)
    var = F.var_pop(y)
    return F.when(var != 0, 1 - F.try_divide(F.avg(e * e), var))


def mape(y: Column, p: Column) -> Column:
    """100 * mean(|e / y'|) with y' = 1e-10 where y = 0."""
    safe = F.when(y == 0, F.lit(1e-10)).otherwise(y)
    return 100 * F.avg(F.abs(_e(y, p) / safe))


def smape(y: Column, p: Column) -> Column:
    return 100 * F.avg(2 * F.abs(_e(y, p)) / (F.abs(y) + F.abs(p) + 1e-8))


def wape(y: Column, p: Column) -> Column:
    return 100 * F.sum(F.abs(_e(y, p))) / (F.sum(F.abs(y)) + 1e-8)


def nrmse(y: Column, p: Column) -> Column:
    rng = F.max(y) - F.min(y)
    return F.when(rng > 0, F.try_divide(rmse(y, p), rng))


def cv_rmse(y: Column, p: Column) -> Column:
    m = F.avg(y)
    return F.when(m > 0, 100 * F.try_divide(rmse(y, p), m))


CORE = ("rmse", "mae", "r2", "mape", "smape", "wape")
_FNS = {"rmse": rmse, "mae": mae, "r2": r2, "mape": mape, "smape": smape, "wape": wape, "nrmse": nrmse, "cv_rmse": cv_rmse}


def metric_aggs(y: str | Column = "y", p: str | Column = "p", names=CORE, with_n: bool = True) -> list[Column]:
    """``n`` and the named metrics as aliased aggregate columns."""
    y = F.col(y) if isinstance(y, str) else y
    p = F.col(p) if isinstance(p, str) else p
    out = [F.count(F.lit(1)).alias("n")] if with_n else []
    out += [_FNS[name](y, p).alias(name) for name in names]
    return out
