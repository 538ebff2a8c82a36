"""Continuous ingest of raw 2-gram records into a typed table and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from collospark.sources.ngram_lines import LINE_SCHEMA, TYPED_COLUMNS, ingest_ngram_lines, rejected_lines


def line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw records arriving as Parquet files (record_id, value) in ``folder``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_line_ingest(lines: DataFrame, typed_path: str, quarantine_path: str,
                      checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Append typed rows and rejected lines to their tables as records arrive.

    Parsing is row by row, so both outputs are appends; the file sinks'
    commit logs and the checkpoints make each row land exactly once, also
    across restarts.
    """
    outputs = [(ingest_ngram_lines(lines), typed_path, "typed"),
               (rejected_lines(lines), quarantine_path, "quarantine")]
    queries = []
    for df, path, name in outputs:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", path).option("checkpointLocation", f"{checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def read_typed(spark: SparkSession, typed_path: str) -> DataFrame:
    return spark.read.parquet(typed_path).select(*TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).select("record_id", "value", "reason")
