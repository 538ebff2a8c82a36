"""Small helpers shared by the training-text jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.operators.graph import connected_components
from collospark.session import require_checkpoint_dir
from collospark.sources.catalog import table_path

#: Text bytes that one task of a text job should hold; decides how many parts a job is cut into.
BYTES_PER_PART = 64 << 20


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "documents"))


def count_parts(total: float | None, per_part: float, least: int = 1) -> int:
    """How many parts of ``per_part`` cover ``total``; grows with the input without an upper limit."""
    return max(least, int((total or 0) // per_part) + 1)


def store(rows: DataFrame) -> DataFrame:
    """rows, written once as Parquet in a new folder beside the checkpoints and read back from there."""
    path = f"{require_checkpoint_dir(rows.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def sound_vector(vector: Column) -> Column:
    """True for a vector without null, infinite or undefined components; null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def word_count(text: Column) -> Column:
    """Number of words parted by ASCII white space; null for null."""
    spaced = F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     "))
    return F.when(spaced == "", F.lit(0)).otherwise(F.size(F.split(spaced, " +"))).cast("long")


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(id, component): smallest id reachable over the links, for every id in a link."""
    edges = links.select(F.col(left).alias("w1"), F.col(right).alias("w2"))
    return connected_components(edges, group=()).select(F.col("word").alias("id"), "component")
