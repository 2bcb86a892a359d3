"""Rounding rules and lenient number parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barnacle.functions.dates import is_month_end, parse_date_key, utc_date, weekday_name
from barnacle.functions.numeric import exact_mean, is_fractional, lenient_double, lenient_volume, round2

# Half-cent price pairs and the change the warehouse stores for them.
TIES = [
    (460.55, 454.775, 5.78),
    (451.45, 446.065, 5.38),
    (448.96, 441.225, 7.73),
    (269.0, 268.985, 0.01),
    (278.83, 283.205, -4.38),
    (306.57, 304.945, 1.62),
    (436.89, 424.365, 12.52),
    (258.855, 254.51, 4.35),
]


def test_measure_rounding_matches_binary_half_even(spark):
    df = spark.createDataFrame(TIES, "a double, b double, expected double")
    got = df.select(round2(F.col("a") - F.col("b")).alias("r"), "expected").collect()
    assert [r.r for r in got] == [r.expected for r in got]


def test_rounding_turns_negative_zero_into_zero(spark):
    value = spark.range(1).select(round2(F.lit(-0.001)).alias("r")).first().r
    assert value == 0.0 and str(value) == "0.0"


def test_exact_mean_rounds_ties_away_from_zero(spark):
    # Means 0.015 and -0.015 are exact ties at 2 places; group 3 has no value.
    df = spark.createDataFrame([(1, 0.01), (1, 0.02), (2, -0.01), (2, -0.02), (3, None)], "g int, x double")
    means = dict(df.groupBy("g").agg(exact_mean(F.col("x"), 2, 2).alias("m")).collect())
    assert means == {1: 0.02, 2: -0.02, 3: None}


@pytest.mark.parametrize("text,expected", [
    ("123.4500", 123.45), (" 12 ", 12.0), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0),
    ("NaN", None), ("inf", None), ("-inf", None), ("1d", None), ("", None), ("-", None),
    ("null", None), ("N/A", None), ("1,234.50", None), (None, None),
])
def test_lenient_double(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(lenient_double(F.col("t"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("text,expected", [("1200", 1200), ("1200.0", 1200), ("12e3", 12000), (" 7 ", 7),
                                           ("NaN", None), ("12.5", None)])
def test_lenient_volume(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(lenient_volume(F.col("t"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    ("12", False), ("12.000", False), ("12.5e1", False), ("1200e-2", False), ("0.000", False), ("0e-5", False),
    ("N/A", False), (None, False), ("12.00000000001", True), ("5e-1", True), (" 1.25e1 ", True), (".5", True),
])
def test_fractions_are_told_from_the_digits(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(is_fractional(F.col("t"))).first()[0] is expected


def test_mean_of_huge_prices(spark):
    df = spark.createDataFrame([(1, 1e15), (1, 3e15), (2, 1e20), (2, 1.0)], "g int, x double")
    assert dict(df.groupBy("g").agg(exact_mean(F.col("x"), 2, 4).alias("m")).collect()) == {1: 2e15, 2: 5e19}


def test_date_helpers(spark):
    row = spark.createDataFrame([("2024-02-29",)], "k string").select(
        parse_date_key(F.col("k")).alias("d")
    ).select(
        "d", weekday_name(F.col("d")).alias("w"), is_month_end(F.col("d")).alias("e")
    ).first()
    assert str(row.d) == "2024-02-29" and row.w == "Thursday" and row.e == 1
    bad = spark.createDataFrame([("2024-02-30",), ("2024-2-3",), ("x",)], "k string").select(
        parse_date_key(F.col("k"))
    ).collect()
    assert all(r[0] is None for r in bad)


def test_utc_date_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = spark.sql("SELECT TIMESTAMP '2024-01-01 23:30:00 UTC' AS t").select(utc_date(F.col("t"))).first()[0]
        assert str(got) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
