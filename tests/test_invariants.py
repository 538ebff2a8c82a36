"""Laws of the counts and scores, and independence from partitioning and row order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from collospark.operators import counts, scoring
from collospark.plans import collocations as coll
from tests.conftest import data_dir, same_rows


@pytest.fixture(scope="module")
def stats(spark):
    return coll.pair_statistics(spark, data_dir("sf0.01")).cache()


def test_counts_laws(stats):
    per_decade = stats.groupBy("decade").agg(F.sum("c12").alias("s"), F.first("n").alias("n"),
                                            F.count_distinct("n").alias("k"))
    assert per_decade.where((F.col("s") != F.col("n")) | (F.col("k") != 1)).count() == 0
    bad = stats.where((F.col("c12") > F.col("c1")) | (F.col("c12") > F.col("c2"))
                      | (F.col("c1") > F.col("n")) | (F.col("c2") > F.col("n")))
    assert bad.count() == 0


def test_score_laws(stats):
    scored = scoring.scored_pairs(stats)
    assert scored.where((F.col("npmi") < -1) | (F.col("npmi") > 1) | (F.col("npmi") == 0)).count() == 0
    rel = scoring.relative_scores(scored)
    sums = rel.groupBy("decade").agg(F.sum("rel_npmi").alias("s"), F.sum("npmi").alias("t"))
    assert sums.where((F.col("t") != 0) & (F.abs(F.col("s") - 1) > 1e-9)).count() == 0


def test_independent_of_partitioning_and_order(spark):
    folder = data_dir("sf0.001")
    base = coll.extract_collocations(spark, folder).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        rows = coll.clean_rows(spark, folder).repartition(5).orderBy(F.rand(3))
        again = coll.collocations_of(rows).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert same_rows(base, again)


def test_splitting_a_count_changes_nothing(spark):
    rows = coll.clean_rows(spark, data_dir("sf0.001"))
    half = F.floor(F.col("occurrences") / 2).cast("bigint")
    halves = rows.select("decade", "w1", "w2", half.alias("occurrences")).unionByName(
        rows.select("decade", "w1", "w2", (F.col("occurrences") - half).alias("occurrences")))
    assert same_rows(coll.collocations_of(rows).collect(), coll.collocations_of(halves).collect())


def test_thresholds_sweep_is_monotone(spark):
    from collospark.plans.analysis import threshold_sweep
    sweep = {(r.min_npmi, r.rel_min_npmi, r.decade): r.selected
             for r in threshold_sweep(spark, data_dir("sf0.01")).collect()}
    for (m, r, d), n in sweep.items():
        for (m2, r2, d2), n2 in sweep.items():
            if d == d2 and m2 >= m and r2 >= r:
                assert n2 <= n


def test_period_counts_match_marginal_tables(stats, spark):
    pairs = stats.select("decade", "w1", "w2", "c12")
    c1 = counts.left_marginals(pairs).groupBy("decade").agg(F.sum("c1").alias("s"))
    n = counts.period_totals(pairs)
    assert c1.join(n, "decade").where(F.col("s") != F.col("n")).count() == 0
