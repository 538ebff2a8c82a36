"""Stop lists: raw one-entry-per-line lists cleaned into sets of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.functions.text import java_trim


def read_stopword_file(spark: SparkSession, path: str, lang: str) -> DataFrame:
    """Raw entries of a stop-list text file (one per line) as (lang, line_no, entry).

    A stop list is a small fixed file, so it is read whole to number its lines
    exactly; a final line break does not start another entry.
    """
    whole = spark.read.text(path, wholetext=True)
    body = F.regexp_replace("value", r"\n\z", "")
    return whole.select(F.posexplode(F.split(body, "\n", -1)).alias("pos", "entry")).select(
        F.lit(lang).alias("lang"), (F.col("pos") + 1).cast("int").alias("line_no"), "entry")


def load_stopwords(raw: DataFrame, lang: str | None = None) -> DataFrame:
    """Distinct (lang, word): entries trimmed of characters up to U+0020, blanks dropped.

    Case is kept, and so are a non-breaking space or byte-order mark inside an
    entry.  With ``lang`` only that language's words are returned.
    """
    if lang is not None:
        raw = raw.where(F.col("lang") == lang)
    return (raw.select("lang", java_trim("entry").alias("word"))
            .where(F.col("word") != "")
            .distinct())


def stopword_list_audit(raw: DataFrame) -> DataFrame:
    """Per language: lines, blank, padded, repeated, distinct words, non-ASCII words."""
    trimmed = raw.select("lang", "line_no", "entry", java_trim("entry").alias("word"))
    blank = F.col("word") == ""
    first_line = (trimmed.where(~blank).groupBy("lang", "word")
                  .agg(F.min("line_no").alias("first_line")))
    flagged = trimmed.join(first_line, ["lang", "word"], "left")
    return (flagged.groupBy("lang").agg(
        F.count("*").alias("lines"),
        F.count(F.when(blank, 1)).alias("blank"),
        F.count(F.when(~blank & (F.col("word") != F.col("entry")), 1)).alias("padded"),
        F.count(F.when(~blank & (F.col("line_no") > F.col("first_line")), 1)).alias("repeated"),
        F.count_distinct(F.when(~blank, F.col("word"))).alias("words"),
        F.count_distinct(F.when(~blank & F.col("word").rlike(r"[^\x00-\x7F]"), F.col("word")))
         .alias("non_ascii"),
    ))
