"""Exact rounding of reported values near decimal ties."""

from decimal import Decimal

from pyspark.sql import functions as F

from qcspark.functions.stats import rounded_mean_from, rounded_percent
from qcspark.functions.values import round_half_up, rounded_difference


def _moments(spark, s: Decimal, n: int):
    return spark.createDataFrame(
        [(n, s, 0, 0, 0, 0, float(s) / n, 0.0, 90.0, 110.0)],
        "_m_n long, _m_s decimal(38,3), _m_inexact long, _m_pinf long, _m_ninf long, _m_nan long, "
        "_m_favg double, _m_fsd double, _m_min double, _m_max double",
    )


def test_mean_a_hair_below_a_tie_rounds_down(spark):
    n = 20_000_001
    s = (Decimal("100.1235") * n - Decimal("0.001")).quantize(Decimal("0.001"))
    row = _moments(spark, s, n).select(rounded_mean_from("_m", 3).alias("m")).first()
    assert row["m"] == 100.123
    exact_tie = (Decimal("100.1235") * 2).quantize(Decimal("0.001"))
    assert _moments(spark, exact_tie, 2).select(rounded_mean_from("_m", 3).alias("m")).first()["m"] == 100.124
    negative = _moments(spark, Decimal("-3.001"), 2).select(rounded_mean_from("_m", 3).alias("m")).first()["m"]
    assert negative == -1.501


def test_percent_and_difference_ties(spark):
    df = spark.createDataFrame([(1, 8, 100.673, 102.2325), (1, 3, 1.0, 2.0005)], "a long, b long, x double, y double")
    rows = df.select(
        rounded_percent("a", "b", 2).alias("p"),
        rounded_difference("x", "y", 3).alias("d"),
        round_half_up(F.col("x") - F.col("y"), 3).alias("naive"),
    ).collect()
    assert rows[0]["p"] == 12.5 and rows[1]["p"] == 33.33
    assert rows[0]["d"] == -1.56 and rows[1]["d"] == -1.001
