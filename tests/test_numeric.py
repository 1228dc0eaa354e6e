"""Exact arithmetic helpers against Python's decimal module."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from canopy.functions.numeric import exact_mean, exact_rounded_mean, ratio_pct, scaled_signal


def _half_up(value: Decimal, places: int) -> float:
    return float(value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-100_000, 100_000), min_size=1, max_size=30), st.integers(0, 3))
def test_exact_rounded_mean(spark, cents, places):
    values = [c / 100 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(exact_rounded_mean("x", places)).collect()[0][0]
    want = _half_up(sum(Decimal(repr(v)) for v in values) / len(values), places)
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 65535), min_size=1, max_size=30))
def test_exact_mean_is_the_nearest_double(spark, raws):
    df = spark.createDataFrame([(r / 100,) for r in raws], "x double")
    got = df.agg(exact_mean("x", 2)).collect()[0][0]
    assert got == sum(raws) / (100 * len(raws))


@settings(max_examples=15, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 10_000), st.integers(0, 3))
def test_ratio_pct(spark, part, extra, places):
    whole = part + extra
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    got = df.select(ratio_pct(F.col("p"), F.col("w"), places)).collect()[0][0]
    assert got == _half_up(Decimal(100 * part) / Decimal(whole), places)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-32768, 65535), min_size=1, max_size=20),
       st.sampled_from([("100", "0", 2), ("4", "0", 0), ("2.55", "0", 1), ("100000", "-90", 5),
                        ("1000", "-8", 3), ("3", "0.5", 2), ("0.25", "-1", 1)]))
def test_scaled_signal(spark, raws, spec):
    divisor, bias, places = spec
    df = spark.createDataFrame([(r,) for r in raws], "r long")
    got = [row[0] for row in df.select(scaled_signal(F.col("r"), divisor, bias, places, 1 << 16)).collect()]
    want = [_half_up(Decimal(r) / Decimal(divisor) + Decimal(bias), places) for r in raws]
    assert got == want
