"""Raw 2-gram record parsing and quarantine, on made-up lines that hit every rule."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from collospark.sources.ngram_lines import ingest_ngram_lines, rejected_lines

# Made-up records for the test: (line, expected typed row or rejection reason).
CASES = [
    ("red wine\t1991\t6\t5\t4", ("red", "wine", 1991, 6, 5, 4)),
    ("red wine\t1999\t4", ("red", "wine", 1999, 4, None, None)),
    ("red wine \t1999\t4", ("red", "wine", 1999, 4, None, None)),
    ("red wine\t1999\t4\t\t", ("red", "wine", 1999, 4, None, None)),
    ("red wine\t1999\t4\t\t7", ("red", "wine", 1999, 4, None, 7)),
    ("red wine\t1999\t4\t5\r", ("red", "wine", 1999, 4, None, None)),
    (" wine\t1999\t4", ("", "wine", 1999, 4, None, None)),
    ("big count\t2005\t3000000000", ("big", "count", 2005, 3000000000, None, None)),
    ("Café au\t1890\t12", ("Café", "au", 1890, 12, None, None)),
    ("red  wine\t1999\t4", "not two words"),
    (" red wine\t1999\t4", "not two words"),
    ("red\t1999\t4", "not two words"),
    ("red wine\t1999\t", "too few fields"),
    ("Hello World", "too few fields"),
    ("", "too few fields"),
    ("red wine\t1999\tmany", "bad count"),
    ("red wine\t1999\t1,234", "bad count"),
    ("red wine\t1999\t12\r", "bad count"),
    ("red wine\tc.1850\t12", "bad year"),
    ("red wine\t\t12", "bad year"),
    ("red wine\t1999\t99999999999999999999", "bad count"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, line) for i, (line, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "record_id bigint, value string")


def test_typed_rows(lines):
    got = {r.record_id: (r.w1, r.w2, r.year, r.match_count, r.page_count, r.volume_count)
           for r in ingest_ngram_lines(lines).collect()}
    expected = {i: exp for i, (_, exp) in enumerate(CASES) if isinstance(exp, tuple)}
    assert got == expected


def test_rejection_reasons(lines):
    got = {r.record_id: r.reason for r in rejected_lines(lines).collect()}
    expected = {i: exp for i, (_, exp) in enumerate(CASES) if isinstance(exp, str)}
    assert got == expected


def test_repeats_kept(spark):
    df = spark.createDataFrame([(1, "a b\t1900\t2"), (1, "a b\t1900\t2")], "record_id bigint, value string")
    assert ingest_ngram_lines(df).count() == 2


def test_strict_mode_fails_on_bad_count(spark):
    df = spark.createDataFrame([(1, "a b\t1900\tmany")], "record_id bigint, value string")
    with pytest.raises(PySparkException):
        ingest_ngram_lines(df, strict=True).collect()
    shape_only = spark.createDataFrame([(1, "Hello World")], "record_id bigint, value string")
    assert ingest_ngram_lines(shape_only, strict=True).count() == 0


def test_years_and_counts_with_leading_zeros(spark):
    # Made-up records whose numbers are long but fit their types.
    df = spark.createDataFrame([(1, "a b\t000000001900\t00000000000000000000002"), (2, "a b\t99999999999\t2"), (3, None)], "record_id bigint, value string")
    assert [(r.record_id, r.year, r.match_count) for r in ingest_ngram_lines(df).collect()] == [(1, 1900, 2)]
    assert {r.record_id: r.reason for r in rejected_lines(df).collect()} == {2: "bad year", 3: "bad year"}


def test_rules_are_tested_once_and_only_on_malformed_records(lines):
    plan = rejected_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("THEN too few fields") == 1
    assert plan.index("[0-9]{1,9}") < plan.index("too few fields")
