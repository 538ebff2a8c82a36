"""Shards of near-equal size by sampled splitters.

Rows are placed on a line by a hash of their text, so equal texts lie
together.  A size-weighted sample of these places gives splitters that cut the
line into many small ranges of near-equal size; a range that turns out
overfull is subdivided by text, and a text that alone outgrows a shard by document.
Each shard takes a run of consecutive ranges.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collospark.llm import tables
from collospark.session import cut_lineage

SHARDS = 24
RANGES_PER_SHARD = 64
BYTES_PER_RANGE = 1 << 30
SAMPLES_PER_RANGE = 16
ROW_OVERHEAD = 8


def assign_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """rows plus (shard, slot); rows needs ``size`` and ``place``, a double from 0 to 1 that orders them.

    Shard sizes differ by about one range.  ``slot`` numbers a shard's rows
    from 0 without gaps.  Rows that share a place stay together unless their
    range is overfull.
    """
    rows = cut_lineage(rows.withColumn("_spread", F.abs(F.xxhash64(*rows.columns))))
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = tables.count_parts(total, BYTES_PER_RANGE, shards * RANGES_PER_SHARD)
    wanted = ranges * SAMPLES_PER_RANGE
    drawn = (F.col("_spread") % 1_000_003) / 1_000_003.0 < F.col("size") * (wanted / max(total, 1))
    sample = sorted(r[0] for r in rows.where(drawn).select("place").collect())  # about `wanted` numbers
    splitters = sorted(set(sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]))
    rows = Bucketizer(splits=[float("-inf"), *splitters, 2.0, float("inf")], inputCol="place", outputCol="_range").transform(rows)
    fair = max(total / ranges, 1.0)
    overfull = (rows.groupBy("_range").agg(F.sum("size").alias("_held"))
                .select("_range", F.when(F.col("_held") > 3 * fair, F.ceil(F.col("_held") / fair)).otherwise(1).alias("_parts")))
    rows = rows.join(F.broadcast(overfull), "_range")   # one row per range
    # rows of one place part only where they outgrow a shard; there are fewer such places than shards
    split = (rows.where("_parts > 1").groupBy("place").agg(F.sum("size").alias("_held"))
             .where(F.col("_held") > total / shards).select("place", F.lit(True).alias("_split")))
    rows = (rows.join(F.broadcast(split), "place", "left")
            .withColumn("_part", F.pmod(F.when(F.col("_split"), F.col("_spread")).otherwise(F.xxhash64("place")), F.col("_parts")))
            .drop("_parts", "_split"))
    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("shard").orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("_held").over(before), F.lit(0)) + F.col("_held") / 2
    plan = (rows.groupBy("_range", "_part").agg(F.sum("size").alias("_held"), F.count("*").alias("_rows"))
            .withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
            .withColumn("_first", F.coalesce(F.sum("_rows").over(within), F.lit(0)))
            .select("_range", "_part", "shard", "_first"))
    order = Window.partitionBy("_range", "_part").orderBy("place", "_spread")
    return (rows.join(F.broadcast(plan), ["_range", "_part"])   # a few rows per range
            .withColumn("slot", F.col("_first") + F.row_number().over(order) - 1)
            .drop("_range", "_part", "_first", "_spread"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row.

    ``size`` is the UTF-8 length of the text plus a fixed overhead; a null
    text counts as empty.  Repeated rows and rows without an id each get a
    slot of their own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    place = F.shiftrightunsigned(F.xxhash64(text), 12).cast("double") / float(1 << 52)
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), place.alias("place"))
    return assign_shards(rows, shards).drop("place")


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """The whole documents table in 24 shards of near-equal bytes."""
    found = shard_documents(tables.read_documents(spark, base))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
