"""Pair counts, period totals and positional marginals.

``group`` is the list of period columns the counts are relative to: decade by
default, or year, century, (corpus, decade), ...  Every sum is a hash
aggregate with a map-side partial step, so a very common word never sends more
than one partial row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.functions.text import century_of, decade_of

DECADE = ("decade",)
#: Period columns of counts by year, decade and century in one table.
SCALE = ("scale", "period")


def pair_counts(rows: DataFrame, group=DECADE, count_col: str = "occurrences") -> DataFrame:
    """c12 per (group, w1, w2): the sum of occurrences, 64-bit."""
    return (rows.groupBy(*group, "w1", "w2")
            .agg(F.sum(F.col(count_col).cast("bigint")).alias("c12")))


def pair_counts_by_scale(rows: DataFrame) -> DataFrame:
    """(scale, period, w1, w2, c12) for every year, decade and century at once.

    The rows are summed by year first; the coarser periods are grouping sets
    over those sums, so the rows are read and reduced once.  Every other
    function here takes the result with ``group=SCALE``.
    """
    years = pair_counts(rows.select("year", "w1", "w2", "occurrences"), ["year"])
    periods = {"year": F.col("year"), "decade": decade_of("year"), "century": century_of("year")}
    keyed = years.select("w1", "w2", "c12", *[period.alias(scale) for scale, period in periods.items()])
    sums = keyed.groupingSets([[scale, "w1", "w2"] for scale in periods], *periods, "w1", "w2").agg(F.sum("c12").alias("c12"))
    scale = F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(name)) for name in periods])
    return sums.select(scale.alias("scale"), F.coalesce(*periods).alias("period"), "w1", "w2", "c12")


def period_totals(pairs: DataFrame, group=DECADE) -> DataFrame:
    """n per group: the sum of c12 over the group's pairs."""
    return pairs.groupBy(*group).agg(F.sum("c12").alias("n"))


def left_marginals(pairs: DataFrame, group=DECADE) -> DataFrame:
    """c1 per (group, w1): occurrences of the word in first position."""
    return pairs.groupBy(*group, "w1").agg(F.sum("c12").alias("c1"))


def right_marginals(pairs: DataFrame, group=DECADE) -> DataFrame:
    """c2 per (group, w2): occurrences of the word in second position."""
    return pairs.groupBy(*group, "w2").agg(F.sum("c12").alias("c2"))


def pair_statistics(pairs: DataFrame, group=DECADE) -> DataFrame:
    """Every pair with c12, its period total n and both marginals c1, c2.

    The marginals are aggregated separately and joined back on their word key
    instead of being computed by a window: the aggregate combines map-side,
    and adaptive execution splits a hot word's join partition, where a window
    would sort all pairs of that word in one task.  n is derived from the
    (much smaller) first-word marginals and travels with them; the per-period
    table has one row per period and is broadcast.
    """
    group = list(group)
    c1 = left_marginals(pairs, group)
    n = c1.groupBy(*group).agg(F.sum("c1").alias("n"))
    c1n = c1.join(F.broadcast(n), group)
    c2 = right_marginals(pairs, group)
    return (pairs.join(c1n, [*group, "w1"])
            .join(c2, [*group, "w2"])
            .select(*group, "w1", "w2", "c12", "n", "c1", "c2"))
