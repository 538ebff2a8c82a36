"""Hard negatives and nearest neighbours against full comparisons in plain numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from collospark.llm import negatives, neighbours

SCHEMA = "vec_id long, embedding array<double>, label int, size int, rank int, bucket string"   # the last three clash with inner names


def rows_of(vectors, labels):
    return [(i, v.tolist(), int(label), 7, 7, "x") for i, (v, label) in enumerate(zip(vectors, labels))]


@pytest.fixture(scope="module")
def drawn():
    """Invented vectors around a few centres; every eleventh repeats the one before it."""
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(9, 12))[draw.integers(0, 9, 700)] + draw.normal(size=(700, 12)) * 0.6
    vectors[11::11] = vectors[10:-1:11][:len(vectors[11::11])]
    return vectors / 4, draw.integers(0, 4, 700)


# Invented rows that take no part, but for the copies of row 0, which count once.
ODD = [(1000, None, 1, 1, 1, ""), (1010, [float("nan")] * 12, 1, 1, 1, ""), (1020, [None] * 12, 1, 1, 1, ""), (1030, [float("inf")] + [0.0] * 11, 1, 1, 1, ""),
       (None, [1.0] * 12, 1, 1, 1, "")]


def test_scores_are_exact_beyond_single_and_double_precision():
    draw = np.random.default_rng(1)
    for size, most in ((1, 5), (64, 256), (200, 1 << 12), (3, 1 << 26)):
        a, b = (draw.integers(-most, most + 1, (7, size)) for _ in "ab")
        exact = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
        assert negatives.exact_scores(a, b).tolist() == exact


@pytest.mark.parametrize("block", [64, 4096])
def test_negatives_match_a_full_comparison(spark, drawn, monkeypatch, block):
    monkeypatch.setattr(negatives, "VECTORS_PER_BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", block // 4)
    monkeypatch.setattr(negatives, "SCORES_AT_ONCE", 1000)
    vectors, labels = drawn
    rows = rows_of(vectors, labels)
    unlabelled = (2000, [1.0] * 12, None, 1, 1, "")
    df = spark.createDataFrame([*rows, rows[0], rows[0], *ODD, unlabelled], SCHEMA)
    got = {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score)
           for r in negatives.hard_negatives(df, F.col("vec_id") % 20 == 0).collect()}
    whole = np.floor(vectors * 256).astype(int)
    expected = {}
    for i in range(0, len(whole), 20):
        score = whole @ whole[i]
        order = sorted(range(len(whole)), key=lambda j: (-score[j], j))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fit = [j for j in order if labels[j] != labels[i] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]][:10]
            expected |= {(i, p, k): (j, score[p], score[j]) for k, j in enumerate(fit, 1)}
    assert got == expected


@pytest.mark.parametrize("group", [50, 8192])
def test_neighbours_reach_the_recall_and_score_exactly(spark, drawn, monkeypatch, group):
    monkeypatch.setattr(neighbours, "VECTORS_PER_GROUP", group)
    vectors, labels = drawn
    rows = rows_of(vectors, labels)
    df = spark.createDataFrame([*rows, rows[0], rows[0], *ODD, (1040, [0.0] * 12, 1, 1, 1, ""), (1050, [1.0, 2.0], 1, 1, 1, "")], SCHEMA)
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for i in range(0, len(unit), 10):
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == i)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5] and i not in {r[1] for r in own}
        cosine = unit @ unit[i]
        assert all(abs(score - cosine[j]) < 1e-12 for _, j, score in own)
        assert own == sorted(own, key=lambda r: (-r[2], r[1]))
        hits += len({r[1] for r in own} & set(sorted(set(range(len(unit))) - {i}, key=lambda j: (-round(cosine[j], 12), j))[:5]))
    assert {r.query_id for r in found} == set(range(0, 700, 10))
    assert hits >= 0.9 * 5 * 70


def test_fewer_rows_than_asked_for(spark):
    df = spark.createDataFrame([(10, [1.0, 0.0], 1), (11, [1.0, 1.0], 1), (12, [0.5, 0.5], 2)], "vec_id long, embedding array<double>, label int")
    assert [(r.query_id, r["rank"], r.vec_id) for r in neighbours.nearest_neighbours(df, F.col("vec_id") == 10).collect()] == [(10, 1, 11), (10, 2, 12)]
    assert [tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") == 10).collect()] == [(10, 11, 1, 12, 65536, 32768)]
    for empty in (df.where("false"), df.withColumn("embedding", F.lit(None).cast("array<double>"))):
        assert neighbours.nearest_neighbours(empty, F.col("vec_id") == 10).count() == 0
        assert negatives.hard_negatives(empty, F.col("vec_id") == 10).count() == 0
