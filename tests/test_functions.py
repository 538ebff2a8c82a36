"""Scalar functions: scores, exact independence test, relative shares, Java double text."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from collospark.functions.scores import independent_counts, npmi, pmi, relative_npmi
from collospark.functions.text import format_java_double, java_double_string, java_trim


@pytest.mark.parametrize("value, text", [
    (0.5414594085108813, "0.5414594085108813"), (1.0e-4, "1.0E-4"), (0.001, "0.001"),
    (-0.30745, "-0.30745"), (2.0, "2.0"), (1234567.0, "1234567.0"), (1.0e7, "1.0E7"),
    (12345678.9, "1.23456789E7"), (-1.3526205445021791e-4, "-1.3526205445021791E-4"),
    (100.0, "100.0"), (0.0, "0.0"), (1.0, "1.0"), (float("inf"), "Infinity"),
])
def test_java_double_text(value, text):
    assert format_java_double(value) == text


def test_java_double_column(spark):
    df = spark.createDataFrame([(1.0e-4,), (0.25,), (None,)], "x double")
    assert [r[0] for r in df.select(java_double_string("x")).collect()] == ["1.0E-4", "0.25", None]


def test_scores_match_formula(spark):
    row = spark.createDataFrame([(8, 9, 12, 31)], "c12 long, c1 long, c2 long, n long").select(
        pmi("c12", "c1", "c2", "n").alias("pmi"), npmi("c12", "c1", "c2", "n").alias("npmi")).first()
    expected = math.log(8) + math.log(31) - math.log(9) - math.log(12)
    assert row.pmi == pytest.approx(expected, rel=1e-12)
    assert row.npmi == pytest.approx(expected / -math.log(8 / 31), rel=1e-12)


def test_independence_is_exact_for_large_counts(spark):
    big = 3037000499  # products near 2**63 must not round
    # big * (big + 2) and (big + 1) ** 2 differ by one, below double precision.
    df = spark.createDataFrame([(2, 3, 6, 9), (big, big + 1, big + 1, big + 2), (big, big, big, big)],
                               "c12 long, c1 long, c2 long, n long")
    got = [r[0] for r in df.select(independent_counts("c12", "c1", "c2", "n")).collect()]
    assert got == [True, False, True]


def test_relative_share_with_zero_total(spark):
    df = spark.createDataFrame([(0.5, 0.0), (-0.5, 0.0), (0.0, 0.0), (0.5, -1.0)], "s double, t double")
    got = [r[0] for r in df.select(relative_npmi("s", "t")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2]) and got[3] == -0.5


def test_java_trim_keeps_nbsp_and_bom(spark):
    df = spark.createDataFrame([(" \tthe\r",), ("\u00a0the",), ("\ufeffof ",), ("  ",)], "e string")
    got = [r[0] for r in df.select(java_trim("e")).collect()]
    assert got == ["the", "\u00a0the", "\ufeffof", ""]
