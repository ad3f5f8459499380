"""Aggregate expressions with exact, engine-independent results.

Means are summed as decimals rather than doubles, so the result does not
depend on how rows are split across tasks, and rounding is half away from
zero on the exact mean. NaN and infinities keep their IEEE meaning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlens.functions.columns import col_of, is_nan

# Decimal used to sum readings exactly: 20 integer and 18 fractional digits.
EXACT_DECIMAL = "decimal(38,18)"

NAN = float("nan")
POS_INF = float("inf")
NEG_INF = float("-inf")


def _special_mean(v: Column) -> Column:
    """Mean forced by NaN or infinities, else null (finite case)."""
    nan_rows = F.count_if(is_nan(v))
    pos = F.count_if(v == F.lit(POS_INF))
    neg = F.count_if(v == F.lit(NEG_INF))
    return (
        F.when(nan_rows > 0, F.lit(NAN))
        .when((pos > 0) & (neg > 0), F.lit(NAN))
        .when(pos > 0, F.lit(POS_INF))
        .when(neg > 0, F.lit(NEG_INF))
    )


def exact_sum(c: str | Column) -> Column:
    """Exact decimal sum of the finite values."""
    v = col_of(c)
    finite = ~is_nan(v) & (F.abs(v) != F.lit(POS_INF))
    return F.try_sum(F.when(finite, v.try_cast(EXACT_DECIMAL)))


def exact_mean(c: str | Column, scale: int | None = None) -> Column:
    """Mean of the non-null values, exact before rounding.

    With `scale`, rounded to that many decimals, halves away from zero.
    A NaN makes the mean NaN; otherwise an infinity makes it infinite
    (both signs together give NaN). Null when there are no values. Values or
    sums beyond 20 integer digits get the mean of the doubles instead.
    """
    v = col_of(c)
    quotient = exact_sum(v) / F.count(v).cast("decimal(20,0)")
    exact = (F.round(quotient, scale) if scale is not None else quotient).cast("double")
    huge = F.count_if(F.abs(v) >= F.lit(1e20)) > 0
    finite_mean = F.when(~huge, exact)
    finite_mean = F.coalesce(finite_mean, F.avg(v))
    return F.coalesce(_special_mean(v), F.when(F.count(v) > 0, finite_mean))


def nan_min(c: str | Column) -> Column:
    """Minimum where any NaN makes the result NaN."""
    v = col_of(c)
    return F.when(F.count_if(is_nan(v)) > 0, F.lit(NAN)).otherwise(F.min(v))



def max_ignoring_nan(c: str | Column) -> Column:
    """Largest value, skipping NaN unless every value is NaN."""
    v = col_of(c)
    return F.coalesce(F.max(F.when(~is_nan(v), v)), F.max(v))


def mean_state(c: str | Column) -> Column:
    """What a group must store so that groups can be merged and exact_mean still be told."""
    v = col_of(c)
    nan_rows, pos, neg = F.count_if(is_nan(v)), F.count_if(v == F.lit(POS_INF)), F.count_if(v == F.lit(NEG_INF))
    total, rows = exact_sum(v), F.count(v)
    inexact = (F.count_if(F.abs(v) >= F.lit(1e20)) > nan_rows + pos + neg) | (total.isNull() & (rows > nan_rows + pos + neg))
    return F.struct(
        total.alias("total"), F.sum(v).alias("rough"), rows.alias("rows"),
        nan_rows.alias("nan"), pos.alias("pos"), neg.alias("neg"), inexact.alias("inexact"),
    )


def merged_mean(state: str, scale: int | None = None) -> Column:
    """The mean over groups from their stored states, as exact_mean gives it for all their rows."""
    part = {name: F.col(f"{state}.{name}") for name in ("total", "rough", "rows", "nan", "pos", "neg", "inexact")}
    total, rows = F.try_sum(part["total"]), F.sum(part["rows"])
    quotient = total / rows.cast("decimal(20,0)")
    exact = (F.round(quotient, scale) if scale is not None else quotient).cast("double")
    pos, neg = F.sum(part["pos"]) > 0, F.sum(part["neg"]) > 0
    return (
        F.when((F.sum(part["nan"]) > 0) | (pos & neg), F.lit(NAN))
        .when(pos, F.lit(POS_INF))
        .when(neg, F.lit(NEG_INF))
        .when(rows > 0, F.coalesce(F.when(~F.bool_or(part["inexact"]), exact), F.sum(part["rough"]) / rows))
    )
