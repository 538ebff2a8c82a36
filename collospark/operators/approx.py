"""Approximate per-period statistics with bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.session import cut_lineage

HEAVY_COUNTERS = 4000
# Summaries are merged in as many levels as the number of tasks needs, so no
# merge sees more than MERGE_FANIN * counters rows.
MERGE_FANIN = 64


def approx_distinct_pairs(rows: DataFrame, group=("decade",), rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (w1, w2) per group (relative std. error ``rsd``)."""
    return rows.groupBy(*group).agg(
        F.approx_count_distinct(F.struct("w1", "w2"), rsd).cast("double").alias("approx_pairs"))


def npmi_quantiles(scored: DataFrame, qs=(0.5, 0.9, 0.99), group=("decade",),
                   accuracy: int = 10000) -> DataFrame:
    """(group, q, npmi) from Spark's mergeable quantile summaries (rank error <= m / accuracy)."""
    group = list(group)
    pct = F.percentile_approx("npmi", list(qs), accuracy).alias("_v")
    per = scored.groupBy(*group).agg(pct)
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("npmi"))
    return per.select(*group, F.inline(pairs)).select(*group, "q", "npmi")


def _reduce(summary: pd.DataFrame, k: int) -> pd.DataFrame:
    """Misra-Gries reduction per decade: keep k counters, less the (k+1)-th largest."""
    out = []
    for decade, part in summary.groupby("decade", sort=False):
        part = part.groupby(["w1", "w2"], as_index=False, sort=False)["c"].sum()
        if len(part) > k:
            part = part.sort_values("c", ascending=False, kind="stable")
            cut = part["c"].iloc[k]
            part = part.iloc[:k].assign(c=lambda p: p["c"] - cut)
            part = part[part["c"] > 0]
        out.append(part.assign(decade=decade))
    if not out:
        return summary.iloc[0:0]
    return pd.concat(out, ignore_index=True)[["decade", "w1", "w2", "c"]]


def heavy_pairs(rows: DataFrame, counters: int = HEAVY_COUNTERS) -> DataFrame:
    """Per decade, candidate frequent pairs with Misra-Gries lower-bound counts.

    Each task folds its rows batch by batch into at most ``counters`` counters
    per decade; summaries are then merged per decade.  Summaries of this kind
    merge without losing their bound: every estimate lies in
    [c12 - n / (counters + 1), c12].
    """
    k = counters
    schema = "decade int, w1 string, w2 string, c long"

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.DataFrame({"decade": pd.Series(dtype="int32"), "w1": pd.Series(dtype="object"),
                                "w2": pd.Series(dtype="object"), "c": pd.Series(dtype="int64")})
        for batch in batches:
            batch = batch.rename(columns={"occurrences": "c"})
            summary = _reduce(pd.concat([summary, batch], ignore_index=True), k)
        yield summary

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        return _reduce(part, k)

    local = rows.select("decade", "w1", "w2", F.col("occurrences").cast("long")).mapInPandas(fold, schema)
    summaries = cut_lineage(local.withColumn("_task", F.spark_partition_id()))
    last = summaries.agg(F.max("_task")).first()[0] or 0
    while last >= MERGE_FANIN:
        last //= MERGE_FANIN
        summaries = (summaries.withColumn("_task", F.floor(F.col("_task") / MERGE_FANIN).cast("int"))
                     .groupBy("decade", "_task")
                     .applyInPandas(lambda part: merge(part).assign(_task=part["_task"].iloc[0]), schema + ", _task int"))
    return summaries.drop("_task").groupBy("decade").applyInPandas(merge, schema)
