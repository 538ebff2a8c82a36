"""Pruning, NPMI scoring, per-period score totals and the collocation test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.functions.scores import (
    independent_counts,
    joint_probability,
    npmi,
    pmi,
    relative_npmi,
)
from collospark.operators.counts import DECADE
from collospark.session import cut_lineage

MIN_COUNT = 2


def keep_scorable(stats: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Drop pairs whose score is undefined or meaningless.

    Dropped: c12 below ``min_count``; exclusive pairs (c12 = c1 and c12 = c2);
    independent pairs (c12 * n = c1 * c2 exactly, PMI 0); and c12 = n (p = 1).
    Dropped pairs still counted in n, c1 and c2.
    """
    c12, c1, c2, n = (F.col(x) for x in ("c12", "c1", "c2", "n"))
    return stats.where(
        (c12 >= min_count)
        & ~((c12 == c1) & (c12 == c2))
        & ~independent_counts(c12, c1, c2, n)
        & (c12 != n))


def exclusive_pairs(stats: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Pairs whose words occur only with each other (c12 = c1 = c2, c12 >= min_count)."""
    c12 = F.col("c12")
    return stats.where((c12 == F.col("c1")) & (c12 == F.col("c2")) & (c12 >= min_count))


def add_scores(stats: DataFrame) -> DataFrame:
    """Add pmi, p = c12 / n and npmi; rows with an undefined score are dropped."""
    scored = stats.withColumns({
        "pmi": pmi("c12", "c1", "c2", "n"),
        "p": joint_probability("c12", "n"),
        "npmi": npmi("c12", "c1", "c2", "n"),
    })
    return scored.where(F.col("npmi").isNotNull() & ~F.isnan("npmi"))


def scored_pairs(stats: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Pairs that survive pruning, with pmi, p and npmi."""
    return add_scores(keep_scorable(stats, min_count))


def score_totals(scored: DataFrame, group=DECADE) -> DataFrame:
    """Per group: sum_npmi (negatives included) and the number of scored pairs."""
    return scored.groupBy(*group).agg(
        F.sum("npmi").alias("sum_npmi"), F.count("*").alias("scored"))


def relative_scores(scored: DataFrame, group=DECADE) -> DataFrame:
    """Each scored pair's share rel_npmi of its group's NPMI sum.

    The scored pairs are stored once and read for both the sums and the rows.
    The sums have one row per group, so they are broadcast: no scored row is
    moved for them.
    """
    group = list(group)
    scored = cut_lineage(scored)
    totals = score_totals(scored, group).select(*group, "sum_npmi")
    return (scored.join(F.broadcast(totals), group)
            .withColumn("rel_npmi", relative_npmi("npmi", "sum_npmi")))


def passes_absolute(min_npmi: float):
    return F.col("npmi") >= F.lit(float(min_npmi))


def passes_relative(rel_min_npmi: float):
    # Spark orders NaN above every number, so 0/0 must be excluded explicitly.
    rel = F.col("rel_npmi")
    return ~F.isnan(rel) & (rel >= F.lit(float(rel_min_npmi)))


def select_collocations(relative: DataFrame, min_npmi: float, rel_min_npmi: float,
                        show_branches: bool = False) -> DataFrame:
    """Pairs with npmi >= min_npmi OR rel_npmi >= rel_min_npmi (both inclusive).

    The relative test divides rather than multiplying out, so a negative sum
    lets negative scores pass, as the definition says.
    """
    absolute = passes_absolute(min_npmi)
    rel = passes_relative(rel_min_npmi)
    out = relative.where(absolute | rel)
    if show_branches:
        out = out.withColumns({"passed_absolute": absolute, "passed_relative": rel})
    return out


def collocations(stats: DataFrame, min_npmi: float, rel_min_npmi: float,
                 group=DECADE, min_count: int = MIN_COUNT) -> DataFrame:
    """Score, total and select in one plan: (group, w1, w2, npmi, rel_npmi, ...)."""
    return select_collocations(relative_scores(scored_pairs(stats, min_count), group),
                               min_npmi, rel_min_npmi)
