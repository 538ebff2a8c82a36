"""Typed 2-gram counts of several corpora and releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["corpus", "w1", "w2", "year"]
OLD_RELEASE = "20090715"
NEW_RELEASE = "20120701"


def usable_counts(counts: DataFrame) -> DataFrame:
    """Rows with a second word, a year and a count."""
    return counts.where(F.col("w2").isNotNull() & F.col("year").isNotNull()
                        & F.col("match_count").isNotNull())


def current_counts(counts: DataFrame) -> DataFrame:
    """Per (corpus, w1, w2, year): the newest release present and its summed count.

    Release names sort in time order.  One aggregate does the merge: the max
    version per key and, alongside, the sum of counts per (key, version);
    older releases never reach a key that has a newer one, whatever order the
    releases arrive in.
    """
    per_version = (usable_counts(counts).groupBy(*KEY, "version")
                   .agg(F.sum("match_count").alias("match_count")))
    newest = F.max_by(F.struct("version", "match_count"), "version")
    return (per_version.groupBy(*KEY).agg(newest.alias("_v"))
            .select(*KEY, F.col("_v.version").alias("version"),
                    F.col("_v.match_count").alias("match_count")))


def merge_release(stored: DataFrame, release: DataFrame) -> DataFrame:
    """Upsert a release into a stored current-count table keyed by (corpus, w1, w2, year).

    A key keeps the stored row unless the release has a newer version for it;
    a release with the stored version replaces that version's count, so
    applying the same release again changes nothing.
    """
    incoming = current_counts(release).select(
        *KEY, F.col("version").alias("_nv"), F.col("match_count").alias("_nc"))
    merged = stored.join(incoming, KEY, "full_outer")
    take_new = F.col("version").isNull() | (F.col("_nv").isNotNull() & (F.col("_nv") >= F.col("version")))
    return merged.select(
        *KEY,
        F.when(take_new, F.col("_nv")).otherwise(F.col("version")).alias("version"),
        F.when(take_new, F.col("_nc")).otherwise(F.col("match_count")).alias("match_count"))


def release_changes(counts: DataFrame, old: str = OLD_RELEASE, new: str = NEW_RELEASE) -> DataFrame:
    """Keys present in both releases with old_count, new_count and their difference."""
    sums = (usable_counts(counts).where(F.col("version").isin(old, new))
            .groupBy(*KEY)
            .agg(F.sum(F.when(F.col("version") == old, F.col("match_count"))).alias("old_count"),
                 F.sum(F.when(F.col("version") == new, F.col("match_count"))).alias("new_count")))
    return (sums.where(F.col("old_count").isNotNull() & F.col("new_count").isNotNull())
            .withColumn("change", F.col("new_count") - F.col("old_count")))


def upsert_release(spark, stored_path: str, release: DataFrame, version_tag: str) -> str:
    """Merge a release into the stored current-count table and write it as a new version.

    The table lives under ``stored_path/version=<tag>``, tags being numbers;
    the newest complete version is the current table.  A tag that is complete
    is not applied again.  A write that broke off stays where it is, and the
    next attempt goes to ``version=<tag>.1``, ``.2`` and so on, so every step
    can be repeated.  Returns the path that holds the version.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(stored_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    tags = [n.split("=", 1)[1] for n in names if n.startswith("version=")]
    complete = sorted((t for t in tags if fs.exists(jvm.org.apache.hadoop.fs.Path(root, f"version={t}/_SUCCESS"))),
                      key=lambda t: [int(part) for part in t.split(".")])
    for tag in complete:
        if tag.split(".")[0] == version_tag:
            return f"{stored_path}/version={tag}"
    stored = spark.read.parquet(f"{stored_path}/version={complete[-1]}") if complete else current_counts(release.limit(0))
    attempts = sum(t.split(".")[0] == version_tag for t in tags)
    target = f"{stored_path}/version={version_tag}" + (f".{attempts}" if attempts else "")
    merge_release(stored, release).write.mode("errorifexists").parquet(target)
    return target
