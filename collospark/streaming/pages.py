"""Streams of page deliveries: late alerts, scan-hour counts, pair counts, collocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from collospark.functions.text import decade_of
from collospark.operators import filters
from collospark.plans import incremental
from collospark.sources.catalog import TABLE_SCHEMAS
from collospark.sources.pages import adjacent_pairs, tokens
from collospark.streaming import merged_counts

LATE_AFTER_HOURS = 24.0
#: Columns of a delivery, in the order that decides which of a page's deliveries is the first.
FIRST = ("ingested_at", "scanned_at", "text", "volume_id")
#: What the aggregates of first_deliveries keep for a page, in their order.
FIRST_STATE = ("struct<first: struct<ingested_at: timestamp, scanned_at: timestamp, text: string, volume_id: bigint, "
               "came: timestamp>, from: timestamp, to: timestamp>")


def page_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Page deliveries arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["book_pages"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool,
           mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode(mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ---------------------------------------------------------------- late deliveries

def late_pages(pages: DataFrame, hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Deliveries that arrive more than ``hours`` after their scan, with the delay in hours."""
    delay = (F.unix_micros("ingested_at") - F.unix_micros("scanned_at")) / 3.6e9
    return (pages.withColumn("delay_hours", delay)
            .where(F.col("delay_hours") > hours)
            .select("page_id", "volume_id", "scanned_at", "ingested_at", "delay_hours"))


def start_late_pages(pages: DataFrame, path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append an alert row per late delivery, exact copies included."""
    return _start(late_pages(pages), path, checkpoint, available_now)


# ---------------------------------------------------------------- scan-hour windows

def scan_window_counts(pages: DataFrame, window: str = "1 hour",
                       watermark: str = "2 days") -> DataFrame:
    """Deliveries and tokens per hour of scan time.

    The watermark on scanned_at bounds the state; deliveries later than the
    watermark are dropped by design.
    """
    return (pages.withWatermark("scanned_at", watermark)
            .groupBy(F.window("scanned_at", window).alias("w"))
            .agg(F.count("*").alias("pages"), F.sum(F.size(tokens("text"))).alias("tokens"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "pages", "tokens"))


def start_scan_window_counts(pages: DataFrame, path: str, checkpoint: str,
                             available_now: bool = True, **kw) -> StreamingQuery:
    """Append the new counts of every hour that a batch changed, the newest hours included."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(path)

    writer = (scan_window_counts(pages, **kw).writeStream.foreachBatch(write).outputMode("update")
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_scan_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """(window_start, window_end, pages, tokens): the latest counts of each hour.

    Counts only grow, so the largest are the latest, and a batch written twice
    after a restart changes nothing.
    """
    return (spark.read.parquet(path).groupBy("window_start", "window_end")
            .agg(F.max("pages").alias("pages"), F.max("tokens").alias("tokens")))


# ---------------------------------------------------------------- first delivery per page

def first_deliveries(pages: DataFrame) -> DataFrame:
    """The first delivery of every page that a batch brings: earliest ingested_at, then scanned_at, then smallest text.

    No watermark: late deliveries are never dropped, and the state holds one
    row per page.  ``fresh`` says that the delivery came with this batch, and
    ``known`` that the page was delivered before it.  Write the result in
    update mode, through :func:`signed_deliveries`.
    """
    now = F.current_timestamp()                      # one moment per batch, the same when the batch is repeated
    best = pages.withColumn("came", now).groupBy("page_id").agg(
        F.min(F.struct(*FIRST, "came")).alias("first"), F.min("came").alias("from"), F.max("came").alias("to"))
    return best.select("page_id", *[f"first.{name}" for name in FIRST], (F.col("first.came") == now).alias("fresh"),
                       ((F.col("from") != now) | (F.col("to") != now)).alias("known"))


def signed_deliveries(fresh: DataFrame, batch_id: int, checkpoint: str) -> DataFrame:
    """Signed page rows of one batch: +1 for a page's new first delivery, -1 for the one it replaces.

    In a stream ordered by arrival nothing is replaced.  Otherwise the replaced
    deliveries are read from the state that the batch before left in
    ``checkpoint``.
    """
    signed = fresh.select("page_id", *FIRST, "sign")
    beaten = fresh.where("known").select("page_id")
    if not beaten.limit(1).count():
        return signed
    state = fresh.sparkSession.read.format("statestore").option("batchId", batch_id - 1).load(checkpoint)
    old = (state.select("key.page_id", F.col("value").cast(FIRST_STATE).alias("value"))
           .select("page_id", *[f"value.first.{name}" for name in FIRST], F.lit(-1).alias("sign")))
    return signed.unionByName(old.join(beaten, "page_id", "left_semi"))


def _merge_signed(pages: DataFrame, checkpoint: str, available_now: bool, merge) -> StreamingQuery:
    """Call ``merge(signed page rows, batch id)`` for every batch of the stream."""
    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where("fresh").select("page_id", *FIRST, "known", F.lit(1).alias("sign")).persist()
        try:
            merge(signed_deliveries(fresh, batch_id, checkpoint), batch_id)
        finally:
            fresh.unpersist()

    writer = (first_deliveries(pages).writeStream.foreachBatch(run).outputMode("update")
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def signed_page_pairs(signed: DataFrame, keep=("scan_date",)) -> DataFrame:
    """(keep..., w1, w2, sign) for each adjacent token pair of the signed pages."""
    # The UTC calendar day, whatever the session's time zone.
    utc_day = F.floor(F.unix_micros("scanned_at") / 86_400_000_000).cast("int")
    dated = signed.withColumn("scan_date", F.date_from_unix_date(utc_day))
    return adjacent_pairs(dated, keep=[*keep, "sign"])


def start_page_pair_counts(pages: DataFrame, path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the pair counts of each page's counted delivery merged under ``path``."""
    merger = merged_counts.CountMerger(pages.sparkSession, path)

    def merge(signed: DataFrame, batch_id: int) -> None:
        changes = signed_page_pairs(signed).groupBy("scan_date", "w1", "w2").agg(F.sum("sign").cast("bigint").alias("occurrences")).persist()
        try:
            merger.merge(changes, batch_id)
        finally:
            changes.unpersist()

    return _merge_signed(pages, checkpoint, available_now, merge)


def read_page_pair_counts(spark: SparkSession, path: str) -> DataFrame:
    """(scan_date, w1, w2, occurrences): the running counts."""
    return merged_counts.read_counts(spark, path)


# ---------------------------------------------------------------- collocations

def start_streaming_collocations(pages: DataFrame, volumes: DataFrame, stopwords: DataFrame,
                                 store: str, checkpoint: str, available_now: bool = True,
                                 **thresholds) -> StreamingQuery:
    """Keep per-decade collocations of the page stream current in an incremental store.

    Each micro-batch's signed pair counts are merged into the store's pair
    counts and only the decades they touch are rescored.  The batch id names
    the delivery, so a batch replayed after a restart is applied once.
    """
    years = volumes.where(F.col("pub_year").isNotNull()).select(
        "volume_id", F.col("pub_year").alias("year"))
    spark = pages.sparkSession

    def merge(signed: DataFrame, batch_id: int) -> None:
        dated = signed.join(years, "volume_id").withColumn("decade", decade_of("year"))
        pairs = adjacent_pairs(dated, keep=["decade", "sign"])
        kept = filters.remove_stopwords(filters.filter_alphabetic(pairs), stopwords)
        delta = (kept.groupBy("decade", "w1", "w2")
                 .agg(F.sum("sign").cast("bigint").alias("c12")).persist())
        try:
            incremental.apply_pair_delta(spark, store, delta, f"batch-{batch_id}", **thresholds)
        finally:
            delta.unpersist()

    return _merge_signed(pages, checkpoint, available_now, merge)
