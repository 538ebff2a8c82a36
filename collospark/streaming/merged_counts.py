"""Running counts of a stream, kept as one merged table instead of a log of changes.

Layout under ``store``:

* ``counts/scan_date=D/version=V`` - (w1, w2, occurrences) of date D
* ``merges/`` - one (batch, scan_date, version) row per date that a batch changed

A batch adds its changes to the dates it touches and writes only those again,
so the table grows with the distinct pairs of a date, not with the stream.  The
rows in ``merges`` are written last: a batch that broke off is redone under a
new version, and one that is repeated after a restart changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGES = "batch bigint, scan_date date, version string"
COUNTS = "scan_date date, w1 string, w2 string, occurrences bigint"


def _current(spark: SparkSession, store: str) -> DataFrame:
    """(scan_date, version) of every date's present counts; version is null for a date that has none left."""
    merges = spark.read.schema(MERGES).parquet(f"{store}/merges")
    return merges.groupBy("scan_date").agg(F.max_by("version", "batch").alias("version"))


def read_counts(spark: SparkSession, store: str, dates: list | None = None) -> DataFrame:
    """(scan_date, w1, w2, occurrences) as of the last merge, of all dates or some."""
    current = _current(spark, store).where(F.col("version").isNotNull())
    if dates is not None:
        current = current.where(F.col("scan_date").isin(dates))
    paths = [f"{store}/counts/scan_date={r['scan_date']}/version={r['version']}" for r in current.collect()]      # one per date
    if not paths:
        return spark.createDataFrame([], COUNTS)
    return (spark.read.schema(COUNTS).option("basePath", f"{store}/counts").parquet(*paths)
            .select("scan_date", "w1", "w2", "occurrences"))


class CountMerger:
    """Merges the batches of one run; counts that this run wrote and replaced are removed one merge later."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.store = spark, store
        self.written: dict = {}
        self.replaced: list[str] = []
        spark.createDataFrame([], MERGES).write.mode("append").parquet(f"{store}/merges")

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def merge(self, changes: DataFrame, batch: int) -> None:
        """Add changes (scan_date, w1, w2, occurrences), which may be negative, to the stored counts."""
        if self.spark.read.schema(MERGES).parquet(f"{self.store}/merges").where(F.col("batch") == batch).limit(1).count():
            return
        dates = [r[0] for r in changes.select("scan_date").distinct().collect()]
        if not dates:
            return
        version = uuid.uuid4().hex
        (read_counts(self.spark, self.store, dates).unionByName(changes)
         .groupBy("scan_date", "w1", "w2").agg(F.sum("occurrences").alias("occurrences"))
         .where(F.col("occurrences") != 0).withColumn("version", F.lit(version))
         .write.mode("append").partitionBy("scan_date", "version").parquet(f"{self.store}/counts"))
        for old in self.replaced:
            path, fs = self._path(old)
            fs.delete(path, True)
        self.replaced, rows = [], []
        for date in dates:
            name = f"{self.store}/counts/scan_date={date}/version={version}"
            path, fs = self._path(name)
            there = fs.exists(path)
            rows.append((batch, date, version if there else None))
            if date in self.written:
                self.replaced.append(self.written.pop(date))
            if there:
                self.written[date] = name
        self.spark.createDataFrame(rows, MERGES).coalesce(1).write.mode("append").parquet(f"{self.store}/merges")
