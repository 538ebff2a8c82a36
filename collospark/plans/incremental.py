"""A stored pair-count table that absorbs deliveries and rescores touched decades.

Layout under ``store``:

* ``pair_counts/decade=D/version=K`` - (w1, w2, c12) of decade D as of version K
* ``collocations/decade=D/version=K`` - (w1, w2, npmi) selected from those counts
* ``manifest/`` - one (delivery_id, decade, version) row per rewritten decade
* ``deliveries/delivery_id=X`` - marker written last, after a delivery is applied

A decade's current data is its highest version in the manifest.  Applying a
delivery writes a new version of only the decades it touches, so no path is
read and overwritten by the same job, untouched decades keep their rows, and a
delivery whose marker exists is skipped: applying it twice counts it once.  A
delivery interrupted before its marker is redone under the same version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.operators import counts, filters, scoring
from collospark.sources.ngram_lines import ingest_ngram_lines

MIN_NPMI = 0.5
REL_MIN_NPMI = 0.001
PAIR_SCHEMA = "w1 string, w2 string, c12 bigint"
COLLOCATION_SCHEMA = "w1 string, w2 string, npmi double"
MANIFEST_SCHEMA = "delivery_id string, decade int, version bigint"


def _path(store: str, *parts: str) -> str:
    return "/".join([store.rstrip("/"), *parts])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def manifest(spark: SparkSession, store: str) -> DataFrame:
    path = _path(store, "manifest")
    if not _exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def current_versions(spark: SparkSession, store: str,
                     excluding: str | None = None) -> list[tuple[int, int]]:
    """(decade, version) of every decade's current data; one small row per decade.

    ``excluding`` leaves out the rows of one delivery, giving the versions
    from before it.
    """
    rows = manifest(spark, store)
    if excluding is not None:
        rows = rows.where(F.col("delivery_id") != excluding)
    rows = rows.groupBy("decade").agg(F.max("version").alias("v")).collect()
    return sorted((r["decade"], r["v"]) for r in rows)


def _read_versions(spark: SparkSession, store: str, table: str, schema: str,
                   versions: list[tuple[int, int]]) -> DataFrame:
    """Rows of ``table`` at the given (decade, version) pairs, in one pruned scan."""
    root = _path(store, table)
    if not versions or not _exists(spark, root):
        return spark.createDataFrame([], "decade int, " + schema)
    wanted = None
    for d, v in versions:
        one = (F.col("decade") == d) & (F.col("version") == v)
        wanted = one if wanted is None else (wanted | one)
    data = spark.read.schema(schema + ", decade int, version bigint").parquet(root)
    return data.where(wanted).drop("version")


def stored_pair_counts(spark: SparkSession, store: str) -> DataFrame:
    """Current (decade, w1, w2, c12) of every decade."""
    return _read_versions(spark, store, "pair_counts", PAIR_SCHEMA, current_versions(spark, store))


def stored_collocations(spark: SparkSession, store: str) -> DataFrame:
    """Current (decade, w1, w2, npmi) of every decade."""
    return (_read_versions(spark, store, "collocations", COLLOCATION_SCHEMA,
                           current_versions(spark, store))
            .select("decade", "w1", "w2", "npmi"))


def apply_pair_delta(spark: SparkSession, store: str, delta: DataFrame, delivery_id: str,
                     min_npmi: float = MIN_NPMI, rel_min_npmi: float = REL_MIN_NPMI) -> bool:
    """Add (decade, w1, w2, c12) deltas to the store and rescore the touched decades.

    Returns False when the delivery was applied before.  Deltas may be
    negative (a retracted page); pairs whose count drops to zero disappear.
    """
    marker = _path(store, "deliveries", f"delivery_id={delivery_id}")
    if _exists(spark, marker):
        return False
    versions = current_versions(spark, store, excluding=delivery_id)
    previous = [r for r in manifest(spark, store).where(F.col("delivery_id") == delivery_id)
                .select("version").distinct().collect()]
    version = previous[0]["version"] if previous else (max((v for _, v in versions), default=0) + 1)
    # The touched decades: one row per decade, a short list on the driver.
    touched = sorted(r["decade"] for r in delta.select("decade").distinct().collect())
    if touched:
        keep = [(d, v) for d, v in versions if d in touched]
        old = _read_versions(spark, store, "pair_counts", PAIR_SCHEMA, keep)
        merged = (old.unionByName(delta.select("decade", "w1", "w2", "c12"))
                  .groupBy("decade", "w1", "w2").agg(F.sum("c12").alias("c12"))
                  .where(F.col("c12") > 0))
        target = _path(store, "pair_counts")
        (merged.withColumn("version", F.lit(version)).hint("rebalance", "decade")   # a file per decade, more for large ones
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("decade", "version").parquet(target))
        fresh = (_read_versions(spark, store, "pair_counts", PAIR_SCHEMA,
                                [(d, version) for d in touched]))
        selected = scoring.collocations(counts.pair_statistics(fresh), min_npmi, rel_min_npmi)
        (selected.select("decade", "w1", "w2", "npmi").withColumn("version", F.lit(version)).hint("rebalance", "decade")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("decade", "version").parquet(_path(store, "collocations")))
        if not previous:
            rows = [(delivery_id, d, version) for d in touched]
            spark.createDataFrame(rows, MANIFEST_SCHEMA).write.mode("append").parquet(
                _path(store, "manifest"))
    spark.createDataFrame([(delivery_id, len(touched))], "delivery_id string, decades int") \
        .write.mode("overwrite").parquet(marker)
    return True


def apply_delivery(spark: SparkSession, store: str, lines: DataFrame, stopwords: DataFrame,
                   delivery_id: str, **thresholds) -> bool:
    """Clean and count a delivery of raw 2-gram records, then merge it into the store."""
    rows = filters.clean_bigrams(ingest_ngram_lines(lines), stopwords)
    return apply_pair_delta(spark, store, counts.pair_counts(rows), delivery_id, **thresholds)


def new_store_path(root: str, name: str = "pair-store") -> str:
    """A fresh store folder name under ``root`` for this run."""
    return os.path.join(root, f"{name}-{os.getpid()}-{os.urandom(4).hex()}")
