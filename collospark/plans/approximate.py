"""Fast approximate statistics of a run, for sizing and threshold choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.operators import approx
from collospark.operators.counts import period_totals
from collospark.plans import collocations as coll

# Report pairs whose lower-bound estimate reaches this share of the decade's
# total: with 4000 counters the estimate is at most n / 4001 below the true
# count, so every pair with c12 >= 0.001 n is reported and, as estimates never
# exceed the true count, no pair with c12 < 0.0005 n is.
HEAVY_SHARE = 0.00075


def approx_distinct_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct word pairs per decade."""
    return approx.approx_distinct_pairs(coll.clean_rows(spark, base))


def approx_heavy_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Frequent pairs of each decade with approximate counts, from bounded summaries."""
    rows = coll.clean_rows(spark, base)
    totals = period_totals(rows.withColumnRenamed("occurrences", "c12"))
    heavy = approx.heavy_pairs(rows)
    return (heavy.join(totals, "decade")
            .where(F.col("c") >= F.lit(HEAVY_SHARE) * F.col("n"))
            .select("decade", "w1", "w2", F.col("c").cast("double").alias("est_c12")))


def approx_npmi_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of NPMI per decade."""
    return approx.npmi_quantiles(coll.scored_of(coll.clean_rows(spark, base)))
