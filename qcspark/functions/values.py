"""Scalar column expressions: missing values, bounds and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qcspark.config import OOS, OOT, PASS

POS_INF = float("inf")
NEG_INF = float("-inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True for null or NaN.  Spark's NaN is a non-null value, larger than
    any number, so it has to be tested for explicitly."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def is_finite(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(POS_INF))


def within(x: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """lo <= x <= hi with bounds inside.  Null when a bound is null."""
    x, lo, hi = col(x), col(lo), col(hi)
    return (x >= lo) & (x <= hi)


def outside_spec(x="assay_result_pct", lo="spec_lower_pct", hi="spec_upper_pct") -> Column:
    """is_oos: strictly outside the row's own specification, or not finite."""
    return F.coalesce(~(is_finite(x) & within(x, lo, hi)), F.lit(True))


def outside_control(x: str | Column, lcl: str | Column, ucl: str | Column, oos: Column) -> Column:
    """is_oot: inside the specification but outside the control band;
    false when the band is unknown."""
    return ~oos & F.coalesce(~within(x, lcl, ucl), F.lit(False))


def status_of(oos: Column, oot: Column) -> Column:
    """Row label; OOS takes precedence over OOT."""
    return F.when(oos, F.lit(OOS)).when(oot, F.lit(OOT)).otherwise(F.lit(PASS))


def status_of_counts(oos_count: Column, oot_count: Column) -> Column:
    """Batch label: the worst row label wins."""
    return status_of(oos_count > 0, oot_count > 0)


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round halves away from zero, keeping infinities and NaN.

    The value is rounded as the decimal number it prints as, so a decimal
    tie such as -1.5595 goes away from zero even when the nearest double
    lies just inside it."""
    c = col(c)
    dec = F.when(is_finite(c), c).try_cast(T.DecimalType(38, 10))
    rounded = F.round(dec, scale).cast("double")
    return F.when(is_finite(c), F.coalesce(rounded, F.round(c, scale))).otherwise(c)


def rounded_difference(a: str | Column, b: str | Column, scale: int) -> Column:
    """a - b rounded to the given decimals, halves away from zero, with the
    subtraction done on the decimal values of a and b."""
    a, b = col(a), col(b)
    da = F.when(is_finite(a), a).try_cast(T.DecimalType(38, 10))
    db = F.when(is_finite(b), b).try_cast(T.DecimalType(38, 10))
    exact = F.round(da - db, scale).cast("double")
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(exact, round_half_up(a - b, scale))
    )
