"""Order-independent mean and sample standard deviation.

Floating-point sums depend on the order rows are added, so two runs over
the same data with different partitioning can disagree in the last bits,
and a borderline result can change label between runs.  Results recorded
at a fixed number of decimals are summed here in decimal arithmetic, which
is exact and associative; the mean and deviation are then derived from the
exact sums with a fixed sequence of floating-point operations.  Groups
holding a value that is not exact at the recorded scale, or a non-finite
value, fall back to the usual floating-point aggregates.

All partial sums are mergeable, so Spark aggregates them map-side before
the shuffle, and a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qcspark.functions.values import POS_INF, is_finite


# Squares and sums of larger values could leave the range of a decimal.
MAX_EXACT = 1e6


def exact_decimal(x: Column, scale: int) -> Column:
    """x as a decimal where that is exact; null for other values, which are
    summed in floating point."""
    dec = F.when(F.abs(x) < MAX_EXACT, x).try_cast(T.DecimalType(38, scale))
    return F.when(dec.cast("double") == x, dec)


def moment_columns(x: str, scale: int, prefix: str) -> list[Column]:
    """Partial aggregates of column x, named with the given prefix."""
    v = F.col(x)
    finite = is_finite(v)
    exact_dec = F.when(finite, exact_decimal(v, scale))
    exact = exact_dec.isNotNull()
    return [
        F.count(v).alias(f"{prefix}_n"),
        F.sum(exact_dec).alias(f"{prefix}_s"),
        F.sum(exact_dec * exact_dec).alias(f"{prefix}_ss"),
        F.count_if(finite & ~exact).alias(f"{prefix}_inexact"),
        F.count_if(v == F.lit(POS_INF)).alias(f"{prefix}_pinf"),
        F.count_if(v == F.lit(-POS_INF)).alias(f"{prefix}_ninf"),
        F.count_if(F.isnan(v)).alias(f"{prefix}_nan"),
        F.avg(v).alias(f"{prefix}_favg"),
        F.stddev_samp(v).alias(f"{prefix}_fsd"),
        F.min(F.when(finite, v)).alias(f"{prefix}_min"),
        F.max(F.when(finite, v)).alias(f"{prefix}_max"),
    ]


def mean_from(prefix: str) -> Column:
    n = F.col(f"{prefix}_n")
    pinf, ninf = F.col(f"{prefix}_pinf"), F.col(f"{prefix}_ninf")
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when((F.col(f"{prefix}_nan") > 0) | ((pinf > 0) & (ninf > 0)), F.lit(float("nan")))
        .when(pinf > 0, F.lit(POS_INF))
        .when(ninf > 0, F.lit(-POS_INF))
        .otherwise(_clamp(
            F.when(F.col(f"{prefix}_inexact") > 0, F.col(f"{prefix}_favg"))
            .otherwise(F.col(f"{prefix}_s").cast("double") / n.cast("double")),
            prefix,
        ))
    )


def _clamp(mean: Column, prefix: str) -> Column:
    """Keep a rounded mean inside the range of the values it summarises, so
    that a constant baseline has its own value as mean."""
    return F.least(F.greatest(mean, F.col(f"{prefix}_min")), F.col(f"{prefix}_max"))


def sd_from(prefix: str) -> Column:
    """Sample standard deviation (divisor n - 1); null below two values."""
    n = F.col(f"{prefix}_n")
    nonfinite = F.col(f"{prefix}_pinf") + F.col(f"{prefix}_ninf") + F.col(f"{prefix}_nan")
    s, ss = F.col(f"{prefix}_s"), F.col(f"{prefix}_ss")
    numerator = n.cast(T.DecimalType(20, 0)) * ss - s * s
    exact_var = numerator.cast("double") / (n.cast("double") * (n - 1).cast("double"))
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(nonfinite > 0, F.lit(float("nan")))
        .when(F.col(f"{prefix}_inexact") > 0, F.col(f"{prefix}_fsd"))
        .otherwise(F.sqrt(F.greatest(exact_var, F.lit(0.0))))
    )


def _half_away_quotient(t: str, d: str) -> str:
    """SQL for t / d rounded to a whole number, halves away from zero, by
    integral division; t is a whole decimal and d a positive count."""
    return f"(CASE WHEN {t} >= 0 THEN ({t} * 2 + {d}) div ({d} * 2) ELSE -((-{t} * 2 + {d}) div ({d} * 2)) END)"


def rounded_mean_from(prefix: str, scale: int) -> Column:
    """The group mean rounded to the given decimals, halves away from zero.

    On the exact path the rational mean s / n is rounded exactly; a mean
    taken in floating point first could sit a hair off a decimal tie in a
    group of many millions of rows and round the wrong way."""
    from qcspark.functions.values import round_half_up

    t = f"CAST({prefix}_s * {10 ** scale} AS DECIMAL(38,0))"
    exact = F.expr(f"CAST({_half_away_quotient(t, prefix + '_n')} AS DOUBLE) / {float(10 ** scale)}D")
    on_exact_path = (
        (F.col(f"{prefix}_n") > 0)
        & (F.col(f"{prefix}_inexact") == 0)
        & (F.col(f"{prefix}_pinf") + F.col(f"{prefix}_ninf") + F.col(f"{prefix}_nan") == 0)
    )
    return F.when(on_exact_path, exact).otherwise(round_half_up(mean_from(prefix), scale))


def rounded_percent(part: str, whole: str, scale: int) -> Column:
    """100 * part / whole rounded to the given decimals, halves away from
    zero, exactly; both are counts and whole is positive."""
    t = f"CAST({part} AS DECIMAL(38,0)) * {100 * 10 ** scale}"
    return F.expr(f"CAST({_half_away_quotient(t, whole)} AS DOUBLE) / {float(10 ** scale)}D")
