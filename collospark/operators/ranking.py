"""Ordering and ranking of scored pairs within their period.

The order is npmi rounded to 9 decimals descending (near-ties that differ in
the last bits rank as ties), then w1 and w2 ascending in binary (code point)
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collospark.operators.counts import DECADE
from collospark.session import cut_lineage

RANK_DECIMALS = 9


def score_order(score: str = "npmi", words=("w1", "w2")) -> list[Column]:
    """Sort expressions: rounded score descending, then the words ascending."""
    return [F.round(F.col(score), RANK_DECIMALS).desc(), *(F.col(w).asc() for w in words)]


def top_within(df: DataFrame, group, order: list[Column], k: int,
               rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    The ``row_number() <= k`` filter is planned as a per-task group limit
    before the shuffle, so each task sends at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def number_within(df: DataFrame, group, order: list[Column],
                  rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number every row 1, 2, ... within its group under ``order``, no row cut.

    A window over the group alone would sort a whole period in one task.
    Instead the rows are range-partitioned on (group, order), which splits a
    large group over many tasks, and sorted within each task.  A small table
    of (task, group) row counts - at most tasks + groups rows - gives each
    block the number of rows of its group in earlier tasks; a row's number is
    that offset plus its position in the block.  ``order`` must be a total
    order up to rows that are fully identical.

    Meant for few, large groups (periods).  Because each group covers a
    contiguous run of tasks, the block table has at most tasks + groups rows;
    it is broadcast, so the ranged rows are not shuffled again.  Many small groups are better served by
    :func:`top_within`-style windows.
    """
    group = list(group)
    keys = [F.col(c).asc() for c in group] + list(order)
    # Without a fixed count, adaptive execution sizes the ranges to the data.
    shuffled = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = (shuffled
              .sortWithinPartitions(*keys)
              .withColumns({"_task": F.spark_partition_id(),
                            "_pos": F.monotonically_increasing_id()}))
    # Both uses below must see the very same task boundaries and positions;
    # a checkpoint fixes them once (and survives lost executors).
    ranged = cut_lineage(ranged)
    blocks = (ranged.groupBy("_task", *group)
              .agg(F.min("_pos").alias("_first"), F.count("*").alias("_rows")))
    before = Window.partitionBy(*group).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    offsets = F.broadcast(blocks.select("_task", *group, "_first", "_before"))
    return (ranged.join(offsets, ["_task", *group])
            .withColumn(rank_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1)
                        .cast("int"))
            .drop("_task", "_pos", "_first", "_before"))


def sort_collocations(selected: DataFrame, group=DECADE) -> DataFrame:
    """All collocations numbered by strength within their period: (group, rank, w1, w2, npmi)."""
    group = list(group)
    ranked = number_within(selected.select(*group, "w1", "w2", "npmi"), group,
                           score_order() + [F.col("npmi").desc()])
    return ranked.select(*group, "rank", "w1", "w2", "npmi")


def top_k_collocations(scored: DataFrame, k: int, group=DECADE) -> DataFrame:
    """The k best pairs of each period: (group, rank, w1, w2, npmi)."""
    group = list(group)
    top = top_within(scored.select(*group, "w1", "w2", "npmi"), group, score_order(), k)
    return top.select(*group, "rank", "w1", "w2", "npmi")
