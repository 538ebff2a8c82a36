"""A hand-sized table that reaches every pruning rule and both threshold branches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from collospark.functions.text import decade_of
from collospark.operators import counts, filters, ranking, scoring

# Made-up 2-gram counts for the test: (w1, w2, year, occurrences).
GOLDEN = [
    ("red", "wine", 1991, 6), ("red", "wine", 1999, 4), ("red", "car", 1995, 2),
    ("white", "wine", 1990, 3), ("fast", "car", 1992, 8), ("fast", "wine", 1993, 1),
    ("Hong", "Kong", 1994, 5), ("The", "car", 1996, 2), ("the", "car", 1996, 50),
    ("red", "of", 1996, 50), ("B2B", "car", 1996, 50), ("café", "wine", 1996, 50),
    ("solo", "pair", 2000, 7), ("aa", "xx", 1980, 2), ("aa", "yy", 1980, 2),
    ("bb", "xx", 1980, 2), ("bb", "yy", 1980, 2),
]
SCORED = {
    ("fast", "car"): (8, 31, 9, 12, 0.613709, 0.399973),
    ("red", "wine"): (10, 31, 12, 14, 0.541459, 0.352886),
    ("The", "car"): (2, 31, 2, 12, 0.346274, 0.225677),
    ("white", "wine"): (3, 31, 3, 14, 0.340386, 0.221840),
    ("red", "car"): (2, 31, 12, 12, -0.307453, -0.200376),
}


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.createDataFrame(GOLDEN, "w1 string, w2 string, year int, match_count bigint")
    stop = spark.createDataFrame([("the",), ("of",)], "word string")
    kept = filters.remove_stopwords(filters.filter_alphabetic(df), stop)
    return kept.select(decade_of("year").alias("decade"), "w1", "w2",
                       F.col("match_count").alias("occurrences"))


@pytest.fixture(scope="module")
def stats(rows):
    return counts.pair_statistics(counts.pair_counts(rows))


def test_pairs_and_totals(stats):
    assert stats.count() == 12
    totals = {r.decade: r.n for r in stats.select("decade", "n").distinct().collect()}
    assert totals == {1980: 8, 1990: 31, 2000: 7}


def test_scored_pairs(stats):
    rel = scoring.relative_scores(scoring.scored_pairs(stats)).collect()
    got = {(r.w1, r.w2): (r.c12, r.n, r.c1, r.c2, round(r.npmi, 6), round(r.rel_npmi, 6)) for r in rel}
    assert got == SCORED


@pytest.mark.parametrize("thresholds, expected", [
    ((0.9, 0.5), 0), ((0.5, 1.0), 2), ((0.9, 0.225), 3), ((0.5, 0.2), 4), ((-1.0, 1.0), 5)])
def test_threshold_branches(stats, thresholds, expected):
    assert scoring.collocations(stats, *thresholds).count() == expected


def test_exclusive_pair_listed(stats):
    got = sorted((r.w1, r.w2) for r in scoring.exclusive_pairs(stats).collect())
    assert got == [("Hong", "Kong"), ("solo", "pair")]


def test_sorted_output(stats):
    sel = scoring.collocations(stats, -1.0, 1.0).select("decade", "w1", "w2", "npmi")
    ranked = [(r.rank, r.w1) for r in ranking.sort_collocations(sel).orderBy("rank").collect()]
    assert ranked == [(1, "fast"), (2, "red"), (3, "The"), (4, "white"), (5, "red")]


def test_composites_from_raw_lines(spark):
    from collospark.plans import collocations as coll
    # The golden table written as made-up raw records.
    lines = spark.createDataFrame([(i, f"{a} {b}\t{y}\t{c}") for i, (a, b, y, c) in enumerate(GOLDEN)],
                                  "record_id bigint, value string")
    stop = spark.createDataFrame([("the",), ("of",)], "word string")
    counted = coll.count_bigrams(lines, stop)
    assert counted.count() == 12
    scored = coll.score_bigrams(counted)
    assert sorted((r.w1, r.w2) for r in scored.collect()) == sorted(SCORED)
    chosen = coll.extract_collocations_from_lines(lines, stop, 0.5, 1.0)
    assert sorted((r.w1, r.w2) for r in chosen.collect()) == [("fast", "car"), ("red", "wine")]


def test_language_filter_per_corpus(spark):
    # Made-up counts for the test: Hebrew words with a final form, with vowel points,
    # with punctuation and a Latin word; English rows with a stop word and a digit.
    rows = [("heb-all", "שלום", "עולם", 1990, 3), ("heb-all", "שָׁלוֹם", "עולם", 1990, 3),
            ("heb-all", "של\"ום", "עולם", 1990, 3), ("heb-all", "abc", "עולם", 1990, 3),
            ("heb-all", "את", "עולם", 1990, 3), ("eng-us", "red", "wine", 1990, 3),
            ("eng-us", "the", "wine", 1990, 3), ("eng-us", "B2B", "wine", 1990, 3),
            ("eng-fiction", "שלום", "עולם", 1990, 3)]
    counts_df = spark.createDataFrame(rows, "corpus string, w1 string, w2 string, year int, match_count bigint")
    stop = spark.createDataFrame([("eng", "the"), ("heb", "את")], "lang string, word string")
    got = sorted((r.corpus, r.w1) for r in filters.filter_language(counts_df, stop).collect())
    assert got == [("eng-us", "red"), ("heb-all", "שלום")]


def test_time_scales_by_hand(spark):
    from collospark.operators import trends
    pairs = [("year", 1901, "a", "b", 2), ("year", 1905, "a", "b", 0), ("year", 1912, "a", "b", 3), ("decade", 1900, "a", "b", 2),
             ("decade", 1910, "a", "b", 3), ("century", 1900, "a", "b", 5), ("century", 1900, "c", "d", 1), ("year", 1999, "c", "d", 1),
             ("decade", 1990, "c", "d", 1)]
    table = spark.createDataFrame(pairs, "scale string, period int, w1 string, w2 string, c12 long")
    chosen = table.where("(scale = 'year' and period = 1912) or (scale = 'decade' and w1 = 'a')")
    assert [tuple(r) for r in trends.time_scales(table, chosen).collect()] == [(1900, "a", "b", 5, False, 2, 1, 2, 3)]


def test_counts_by_scale_are_those_of_each_period(spark):
    rows = spark.createDataFrame([(1899, "a", "b", 1), (1900, "a", "b", 2), (1901, "a", "b", 4), (1910, "a", "b", 8), (1910, "b", "a", 16)],
                                 "year int, w1 string, w2 string, occurrences long")
    got = {(r["scale"], r.period, r.w1): r.c12 for r in counts.pair_counts_by_scale(rows).collect()}
    assert got == {("year", 1899, "a"): 1, ("year", 1900, "a"): 2, ("year", 1901, "a"): 4, ("year", 1910, "a"): 8, ("year", 1910, "b"): 16,
                   ("decade", 1890, "a"): 1, ("decade", 1900, "a"): 6, ("decade", 1910, "a"): 8, ("decade", 1910, "b"): 16,
                   ("century", 1800, "a"): 1, ("century", 1900, "a"): 14, ("century", 1900, "b"): 16}
