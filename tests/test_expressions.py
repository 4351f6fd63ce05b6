"""Rounding, bands and NULL rules of the shared column expressions."""

import pytest
from pyspark.sql import functions as F

from marketscore.functions.expressions import answer_flag, any_selected, band_score, price_level_score, rounded_percent
from marketscore.spec import PAYMENT_BANDS, ROAD_BANDS


@pytest.mark.parametrize("k,n,expected", [
    (1, 20, 5.0), (5, 101, 5.0), (1, 16, 6.2), (3, 4, 75.0), (0, 7, 0.0), (7, 7, 100.0),
    (1, 2000, 0.0), (3, 2000, 0.2), (1, 8, 12.5), (1, 3, 33.3), (2, 3, 66.7),
])
def test_rounded_percent_is_exact_half_even(spark, k, n, expected):
    df = spark.createDataFrame([(k, n)], "k long, n long")
    got = df.select(rounded_percent("k", "n").alias("p")).first()["p"]
    assert got == expected


def test_rounded_percent_matches_decimal_rounding_exhaustively(spark):
    from decimal import ROUND_HALF_EVEN, Decimal

    pairs = spark.range(1, 121).withColumnRenamed("id", "n").crossJoin(spark.range(0, 121).withColumnRenamed("id", "k"))
    rows = pairs.where(F.col("k") <= F.col("n")).select("k", "n", rounded_percent("k", "n").alias("p"))
    for r in rows.collect():
        exact = (Decimal(100 * r["k"]) / Decimal(r["n"])).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN)
        assert Decimal(str(r["p"])) == exact, (r["k"], r["n"])


def test_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(0, 0)], "k long, n long")
    assert df.select(rounded_percent("k", "n").alias("p")).first()["p"] is None


@pytest.mark.parametrize("p,points", [(4.9, 4.0), (5.0, 3.0), (9.9, 3.0), (10.0, 2.0), (49.9, 1.0), (50.0, 0.0), (None, None)])
def test_lower_closed_bands(spark, p, points):
    df = spark.createDataFrame([(p,)], "p double")
    got = df.select(band_score("p", ROAD_BANDS).alias("s")).first()["s"]
    assert got == points


@pytest.mark.parametrize("p,points", [(75.0, 2.0), (75.1, 3.0), (25.0, 0.0), (25.1, 1.0), (None, None)])
def test_upper_closed_bands(spark, p, points):
    df = spark.createDataFrame([(p,)], "p double")
    got = df.select(band_score("p", PAYMENT_BANDS).alias("s")).first()["s"]
    assert got == points


def test_any_selected_null_beside_one(spark):
    df = spark.createDataFrame([(1, None), (0, 0), (0, 1)], "a int, b int")
    got = [r["f"] for r in df.select(any_selected(["a", "b"]).alias("f")).collect()]
    assert got == [None, 0, 1]


def test_answer_flag_is_case_sensitive(spark):
    df = spark.createDataFrame([("yes",), ("Yes",), (None,), ("no",)], "a string")
    assert [r["f"] for r in df.select(answer_flag("a", "yes").alias("f")).collect()] == [1, 0, None, 0]


@pytest.mark.parametrize("m,b,points", [
    (151.0, 100.0, -2.0), (150.0, 100.0, -1.5), (110.0, 100.0, 0.0), (110.01, 100.0, -1.0),
    (90.0, 100.0, 1.0), (50.0, 100.0, 2.0), (50.01, 100.0, 1.5), (0.0, 0.0, 2.0), (None, 100.0, None),
])
def test_price_level_points(spark, m, b, points):
    df = spark.createDataFrame([(m, b)], "m double, b double")
    row = df.select(price_level_score("m", "b").alias("s")).first()
    assert row["s"] == points
