"""Mixing of sources to target weights by capped water-filling.

Every source asks for a share of the mix in proportion to its weight, but is
read at most ``epochs`` times.  What capped sources can't give is shared by
weight among the others until no target is above its cap.  A source then gives
its whole documents as often as fits, and the rest of its target from its
documents in a seeded random order; the last one of those gives a part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collospark.llm import tables
from collospark.session import cut_lineage

EPOCHS = 3
SEED = 17
BINS = 4096


def source_targets(sources: DataFrame, epochs: float = EPOCHS) -> DataFrame:
    """sources (source, weight, source_size) plus target; the targets add up to the sizes' sum.

    The water level rises from pass to pass; each pass caps the sources whose
    cap it has reached and shares what is missing among the rest.
    """
    cap = F.col("source_size") * float(epochs)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        row = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)).alias("capped"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        risen = (total - row["capped"]) / row["weight"] if row["weight"] else level
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def mix(rows: DataFrame, weights: DataFrame, epochs: float = EPOCHS, seed: int = SEED) -> DataFrame:
    """rows (with source, size, _order) plus source_size, target and taken.

    ``taken`` is how many of the row's words the mix holds, repeats counted:
    a multiple of its size, but for one row per source.  ``_order`` is a
    random long that fixes the order in which rows give the fractional part.
    """
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    rows = rows.withColumn("_bin", F.pmod(F.xxhash64(F.lit(seed), "_order"), F.lit(BINS)))
    held = cut_lineage(rows.groupBy("source", "_bin").agg(F.sum("size").alias("held")))
    sizes = held.groupBy("source").agg(F.sum("held").alias("source_size"))
    known = weights.withColumnRenamed("source", "_source")
    sizes = cut_lineage(sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    plan = (source_targets(sizes, epochs)
            .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
            .withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")))
    # the bin in which a source's rest runs out, and what is left for it there
    filled = Window.partitionBy("source").orderBy("_bin")
    bins = held.withColumn("upto", F.sum("held").over(filled))
    plan = plan.withColumnRenamed("source", "_source")
    cut = (bins.join(plan, F.col("source").eqNullSafe(F.col("_source")))
           .groupBy("_source", "source_size", "target", "whole", "rest")
           .agg(F.min(F.when(F.col("upto") > F.col("rest"), F.col("_bin"))).alias("cut"),
                F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto"))).alias("gone")))
    placed = rows.join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")   # one row per source
    cut_bin = F.coalesce("cut", F.lit(BINS))
    sure = placed.where(F.col("_bin") != cut_bin).withColumn("part", F.when(F.col("_bin") < cut_bin, F.col("size")).otherwise(0))
    before = Window.partitionBy("source").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.coalesce("gone", F.lit(0)) - F.coalesce(F.sum("size").over(before), F.lit(0))
    split = placed.where(F.col("_bin") == cut_bin).withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), left)))
    return (sure.unionByName(split)
            .withColumn("taken", (F.col("whole") * F.col("size") + F.col("part")).cast("long"))
            .drop("_bin", "cut", "gone", "rest", "_order"))


def cycle_weights(rows: DataFrame, cycle=(1, 2, 3)) -> DataFrame:
    """(source, weight): sources in code-point order, null last, take the cycle's weights in turn."""
    sources = rows.groupBy("source").agg(F.lit(1).alias("_one"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1   # one row per source
    turn = F.element_at(F.array(*map(F.lit, cycle)), (F.pmod(place, F.lit(len(cycle))) + 1).cast("int"))
    return sources.select("source", turn.cast("double").alias("weight"))


def measured(docs: DataFrame) -> DataFrame:
    """docs plus size (words of the text, 0 for null) and _order, for :func:`mix`."""
    return (docs.withColumn("size", F.coalesce(tables.word_count(F.col("text")), F.lit(0)))
            .withColumn("_order", F.xxhash64("doc_id", F.length("text"), F.lit(SEED))))


def mixed_documents(docs: DataFrame, epochs: float = EPOCHS) -> DataFrame:
    """The mix itself, with the columns of docs: rows repeated whole, and one per source cut to its part.

    Rows without words belong to no mix and appear once.
    """
    # columns of the same names as those of the mix stay apart in here
    rows = measured(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("_document")))
    found = mix(rows, cycle_weights(docs), epochs)
    first = F.array_join(F.slice(F.split(F.col("text"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), 1, F.col("part").cast("int")), "")
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + F.when(F.col("part") > 0, 1).otherwise(0))
    return (found.withColumn("_copy", F.explode(F.sequence(F.lit(0), copies.cast("int"))))
            .where("_copy > 0")
            .withColumn("text", F.when((F.col("_copy") > F.col("whole")) & (F.col("part") < F.col("size")), first)
                        .otherwise(F.col("text")))
            .select(*(F.col("text") if name == "text" else F.col("_document")[name].alias(name) for name in docs.columns)))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = tables.read_documents(spark, base).select("doc_id", "text", "source")
    rows = cut_lineage(measured(docs).drop("text"))
    return mix(rows, cycle_weights(rows)).select("doc_id", "size", "source_size", "target", "taken")
