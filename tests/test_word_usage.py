"""Word similarity, association measures, long-s repair, company drift and concordances on hand-made rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from collospark.operators import spelling, trends
from collospark.operators.vectors import nearest_words
from collospark.plans import judgments
from collospark.sources.pages import concordance


@pytest.mark.parametrize("words_per_block", [7, 2048])
def test_nearest_words_are_those_of_a_full_comparison(spark, words_per_block):
    draw = np.random.default_rng(3)
    vectors = {(decade, f"w{i}"): draw.normal(size=5) for decade, n in ((1900, 40), (1910, 4), (1920, 1)) for i in range(n)}
    vectors = {key: v / np.linalg.norm(v) for key, v in vectors.items()} | {(1900, "W1"): np.zeros(5)}
    df = spark.createDataFrame([(*key, v.tolist()) for key, v in vectors.items()], "decade int, word string, vector array<double>")
    got = {}
    for r in nearest_words(df, 10, words_per_block).collect():
        got.setdefault((r.decade, r.word), []).append((r["rank"], r.neighbour, r.cosine))
    for (decade, word), own in vectors.items():
        others = sorted((-round(float(own @ v), 9), w) for (d, w), v in vectors.items() if d == decade and w != word)[:10]
        found = sorted(got.get((decade, word), []))
        assert [r[0] for r in found] == list(range(1, len(others) + 1))
        assert [round(r[2], 9) for r in found] == pytest.approx([-c for c, _ in others])
        assert len({r[1] for r in found} - {word}) == len(others)


def test_measures_equal_a_count_of_all_combinations(spark):
    # made-up votes, among them repeated ones, ties and pairs that were never scored
    draw = random.Random(4)
    scored = [(1900, f"a{i}", "b", c12, c12 + draw.randint(0, 3), c12 + draw.randint(0, 3), 60, float(c12 % 4), 0.1 * (c12 % 5))
              for i in range(20) for c12 in [draw.randint(2, 9)]]
    votes = [(1900, f"a{draw.randint(0, 24)}", "b", draw.random() < 0.4) for _ in range(60)]
    table = spark.createDataFrame(scored, "decade int, w1 string, w2 string, c12 long, c1 long, c2 long, n long, pmi double, npmi double")
    vote_rows = spark.createDataFrame(votes, "decade int, w1 string, w2 string, good boolean")
    got = {r.measure: r for r in judgments.compare_measures(vote_rows, table).collect()}
    assert set(got) == {"count", "pmi", "npmi", "dice", "t_score", "log_likelihood"}

    def g2(c12, c1, c2, n):
        cells = [(c12, c1, c2), (c1 - c12, c1, n - c2), (c2 - c12, n - c1, c2), (n - c1 - c2 + c12, n - c1, n - c2)]
        return 2 * sum(o * np.log(o * n / (r * c)) for o, r, c in cells if o)

    for measure, value in {"count": lambda c12, c1, c2, n, pmi, npmi: c12, "pmi": lambda *x: x[4], "npmi": lambda *x: x[5],
                           "dice": lambda c12, c1, c2, *_: 2 * c12 / (c1 + c2),
                           "t_score": lambda c12, c1, c2, n, *_: (c12 - c1 * c2 / n) / c12 ** 0.5,
                           "log_likelihood": lambda c12, c1, c2, n, *_: g2(c12, c1, c2, n)}.items():
        known = {r[1]: round(value(*r[3:]), 9) for r in scored}
        good, bad = ([known.get(v[1], -1e9) for v in votes if v[3] is side] for side in (True, False))
        wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
        assert (got[measure].good, got[measure].bad) == (len(good), len(bad))
        assert got[measure].auc == pytest.approx(wins / len(good) / len(bad))
    one_sided = judgments.compare_measures(vote_rows.where("good"), table).collect()
    assert len(one_sided) == 6 and all(r.auc is None and r.bad == 0 for r in one_sided)
    assert all(r.good == r.bad == 0 for r in judgments.compare_measures(vote_rows.where("false"), table).collect())


def test_long_s_is_repaired_by_the_commonest_modern_word(spark):
    modern = {"last": 9, "laft": 2, "fast": 5, "fish": 5, "self": 7, "sets": 4, "fets": 4, "lost": 3, "loft": 3, "ssssssssss": 2, "Sun": 9, "f": 1}
    expected = {"laft": "last",          # more common than the old spelling
                "faft": "fast",          # one f may stay
                "felf": "self",          # and not selsf or fels
                "fets": None,            # sets is only as common
                "feft": None,            # no modern word arises
                "loft": None,            # likewise lost
                "fast": None,            # nothing arises from it that is modern
                "last": None, "Fun": None, "ffffffffff": "ssssssssss"}
    got = {r.word: r.repaired for r in spelling.long_s_repairs(
        spark.createDataFrame([(w,) for w in expected] * 2, "word string"),
        spark.createDataFrame(list(modern.items()), "word string, count long")).collect()}
    assert got == {w: x for w, x in expected.items() if x}
    # of equally common words the smaller one wins: fafs gives fass and safs
    tie = spelling.long_s_repairs(spark.createDataFrame([("fafs",)], "word string"),
                                  spark.createDataFrame([("safs", 3), ("fass", 3), ("sass", 2)], "word string, count long"))
    assert [r.repaired for r in tie.collect()] == ["fass"]


def test_repaired_pairs_join_the_right_words(spark):
    pairs = spark.createDataFrame([(1700, "laft", "night", 4), (1700, "last", "night", 3), (1810, "laft", "laft", 2), (1820, "laft", "night", 1),
                                   (1900, "last", "night", 8)], "decade int, w1 string, w2 string, c12 long")
    assert sorted(map(tuple, spelling.repair_pairs(pairs).collect())) == [
        (1700, "last", "night", 7, 4), (1810, "last", "last", 2, 2), (1820, "laft", "night", 1, 0), (1900, "last", "night", 8, 0)]


def test_company_drift_keeps_its_laws(spark):
    base = [("red", "wine", 3), ("wine", "red", 1), ("red", "red", 2), ("old", "wine", 4), ("new", "car", 0)]
    rows = [(1900, *r) for r in base] + [(1910, a, b, 7 * n) for a, b, n in base]                 # all counts by one number
    rows += [(1920, "red", "car", 5), (1920, "wine", "old", 5), (1940, "red", "car", 5)]
    got = {(r.decade, r.word): (r.occurrences, r.prev_occurrences, r.overlap)
           for r in trends.company_drift(spark.createDataFrame(rows, "decade int, w1 string, w2 string, c12 long")).collect()}
    assert {k: v for k, v in got.items() if k[0] == 1910} == {
        (1910, "red"): (56, 8, pytest.approx(1.0)), (1910, "wine"): (56, 8, pytest.approx(1.0)), (1910, "old"): (28, 4, 1.0)}
    # old preceded wine and now follows it, which is other company; car is new, and 1940 has no decade before
    assert {k: v for k, v in got.items() if k[0] != 1910} == {(1920, "red"): (5, 56, 0.0), (1920, "wine"): (5, 56, 0.0), (1920, "old"): (5, 28, 0.0)}
    assert max(v[2] for v in got.values()) <= 1


def test_concordance_lists_every_place(spark):
    texts = {1: "a b a b a", 2: "x y\nred  wine. red wine\tand red wine", 3: "wine", 4: "", 5: "red wine", 6: " ".join(["a", "b"] * 300)}
    pages = spark.createDataFrame([(i, 10 * i, 1900 if i != 5 else 1910, t) for i, t in texts.items()],
                                  "page_id long, volume_id long, decade int, text string")
    pairs = {(1900, "a", "b"), (1900, "b", "a"), (1900, "red", "wine")}
    expected = []
    for i, text in texts.items():
        t = text.split()
        expected += [(i, k + 1, 10 * i, 1900, t[k], t[k + 1], " ".join(t[max(0, k - 5):k]), " ".join(t[k + 2:k + 7]))
                     for k in range(len(t) - 1) if i != 5 and (1900, t[k], t[k + 1]) in pairs]
    found = concordance(pages, spark.createDataFrame([*pairs, *pairs], "decade int, w1 string, w2 string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert found.where(F.col("left_context").isNull() | F.col("right_context").isNull()).count() == 0


def test_break_is_the_year_in_which_use_began(spark):
    from collospark.operators.breaks import usage_breaks
    # made-up yearly counts: x y starts in 1930, a b is used evenly, 1950 has no occurrences at all
    rows = [(year, "a", "b", 10) for year in range(1900, 1950)] + [(year, "x", "y", 5) for year in range(1930, 1950)] + [(1950, "x", "y", 0)]
    pairs = spark.createDataFrame(rows, "year int, w1 string, w2 string, c12 long")
    found = usage_breaks(pairs, spark.createDataFrame([("x", "y"), ("x", "y")], "w1 string, w2 string")).collect()
    assert [(r.w1, r.break_year, r.share_before) for r in found] == [("x", 1930, 0.0)] and found[0].share_since == pytest.approx(100 / 300)
    only = pairs.where("year = 1940")
    assert usage_breaks(only, only).count() == 0


def test_markers_change_places_with_the_corpora(spark):
    from collospark.plans.corpora import marked_pairs
    rows = [("f", 1900, "once", "upon", 40), ("g", 1900, "once", "upon", 5), ("f", 1900, "a", "b", 60), ("g", 1900, "a", "b", 95),
            ("f", 1910, "a", "b", 9), ("g", 1910, "c", "d", 0)]                                  # g has nothing in 1910
    table = spark.createDataFrame(rows, "corpus string, decade int, w1 string, w2 string, match_count long")
    one, other = ({(r.w1, r.one_count, r.other_count, round(r.log_likelihood, 9), r.typical_of) for r in marked_pairs(table, *names).collect()}
                  for names in (("f", "g"), ("g", "f")))
    assert {(r[0], r[4]) for r in one} == {("once", "f"), ("a", "g")} and other == {(w, b, a, g, t) for w, a, b, g, t in one}


def test_books_are_dated_by_their_pairs(spark):
    from collospark.plans.pages import date_books
    stats = [(1800, "thou", "art", 8), (1800, "a", "b", 2), (1900, "motor", "car", 5), (1900, "a", "b", 5), (1910, "a", "b", 1), (1910, "motor", "car", 1)]
    books = [(1, "thou", "art", 3), (1, "a", "b", 1), (2, "motor", "car", 2), (3, "un", "known", 4), (4, "a", "b", 1)]
    got = {r.volume_id: r for r in date_books(spark.createDataFrame(books, "volume_id long, w1 string, w2 string, times long"),
                                              spark.createDataFrame(stats, "decade int, w1 string, w2 string, c12 long")).collect()}
    assert {i: (r.pairs, r.best_decade) for i, r in got.items()} == {1: (4, 1800), 2: (2, 1900), 4: (1, 1900)}     # ties go to the earliest
    assert got[2].fit == pytest.approx(2 * np.log((5 / 10 + 6 / 22) / 2))
