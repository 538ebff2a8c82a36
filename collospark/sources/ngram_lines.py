"""Raw 2-gram records: reading, parsing, quarantine of malformed lines.

A record is ``w1 w2<TAB>year<TAB>match_count[<TAB>page_count<TAB>volume_count]``.
Fields split on TAB and tokens on single spaces; trailing empty fields and
trailing empty tokens are dropped, so ``a b `` keeps (a, b) while `` a b`` and
``a  b`` have three tokens.  A well-formed line has at least three fields,
exactly two tokens, an all-digit year and an all-digit count that fits 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collospark.functions.text import decade_of

LINE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType(), True),
    T.StructField("value", T.StringType(), True),
])

TYPED_COLUMNS = ["record_id", "w1", "w2", "year", "match_count", "page_count", "volume_count"]

# Rejection reasons, in the order lines are tested.
TOO_FEW_FIELDS = "too few fields"
NOT_TWO_WORDS = "not two words"
BAD_YEAR = "bad year"
BAD_COUNT = "bad count"
REJECTION_REASONS = (TOO_FEW_FIELDS, NOT_TWO_WORDS, BAD_YEAR, BAD_COUNT)


def read_ngram_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw records from plain text files, one record per line; record_id is null."""
    return (spark.read.text(path)
            .select(F.lit(None).cast("bigint").alias("record_id"), F.col("value")))


def read_ngram_sequencefile(spark: SparkSession, path: str) -> DataFrame:
    """Raw records from Hadoop SequenceFiles of (LongWritable, Text).

    The key becomes record_id.  The Hadoop input format splits the files across
    tasks, so the scan is as parallel as the files allow.
    """
    rdd = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, LINE_SCHEMA)


# A well-formed record as one anchored pattern over the raw line.  Field 1 is
# two tokens split by one space (the first may be empty, trailing spaces are
# dropped); fields 2 and 3 are digits; anything may follow a further tab.  No
# part can end in more than one place, so none gives back what it took.
WELL_FORMED = r"\A[^ \t]*+ [^ \t]++ *+\t[0-9]++\t[0-9]++(?:\t|\z)"
# The same with a year and a count so short that they fit their types.
SURELY_WELL_FORMED = r"\A[^ \t]*+ [^ \t]++ *+\t[0-9]{1,9}+\t[0-9]{1,18}+(?:\t|\z)"
# Tests for the first failing rule, on the raw line.
_THREE_FIELDS = r"\A[^\t]*\t[^\t]*\t[\s\S]*[^\t]"
_TWO_WORDS = r"\A[^ \t]* [^ \t]+ *\t"
_YEAR = r"\A[^\t]*\t([0-9]+)\t"
_COUNT = r"\A[^\t]*\t[^\t]*\t([0-9]+)(?:\t|\z)"


def _digits(c: Column, as_type: str) -> Column:
    """The field as ``as_type`` when it is all ASCII digits and fits, else null."""
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast(as_type))


def _field(i: int) -> Column:
    """Field ``i`` (1-based) of a line with at least ``i`` fields, by plain substring search."""
    return F.substring_index(F.substring_index("value", "\t", i), "\t", -1)


def _typed_columns() -> dict:
    """Typed fields of a well-formed line.

    Words, year and count come from substring searches, which stay cheap when
    later word filters are pushed down and evaluated next to the scan; the
    optional fields 4 and 5 come from one split on tabs.
    """
    first = F.substring_index("value", "\t", 1)
    fields = F.split("value", "\t", -1)
    return {
        "w1": F.substring_index(first, " ", 1),
        "w2": F.substring_index(F.substring_index(first, " ", 2), " ", -1),
        "year": _field(2).try_cast("int"),
        "match_count": _field(3).try_cast("bigint"),
        "page_count": _digits(F.get(fields, 3), "bigint"),
        "volume_count": _digits(F.get(fields, 4), "bigint"),
    }


def rejection_reason() -> Column:
    """The first rule a raw line breaks, or null for a well-formed line."""
    v = F.col("value")
    return (F.when(~v.rlike(_THREE_FIELDS), F.lit(TOO_FEW_FIELDS))
             .when(~v.rlike(_TWO_WORDS), F.lit(NOT_TWO_WORDS))
             .when(F.regexp_extract(v, _YEAR, 1).try_cast("int").isNull(), F.lit(BAD_YEAR))
             .when(F.regexp_extract(v, _COUNT, 1).try_cast("bigint").isNull(), F.lit(BAD_COUNT)))


def parse_ngram_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null for well-formed lines) and the typed fields to raw records.

    The typed fields are meaningful only where ``reason`` is null.
    """
    return lines.withColumn("reason", rejection_reason()).withColumns(_typed_columns())


def well_formed() -> Column:
    """True for lines that parse: the pattern matches and year and count fit their types."""
    return (F.col("value").rlike(SURELY_WELL_FORMED)
            | (F.col("value").rlike(WELL_FORMED)
               & _field(2).try_cast("int").isNotNull()
               & _field(3).try_cast("bigint").isNotNull()))


def ingest_ngram_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed rows of the well-formed records, repeats kept.

    With ``strict`` the job fails on the first line whose year or count is bad
    instead of setting it aside.
    """
    if strict:
        reason = rejection_reason()
        failure = F.raise_error(F.concat(F.lit("malformed 2-gram record: "), reason,
                                         F.lit(": "), F.col("value")))
        lines = lines.where(F.when(reason.isin(BAD_YEAR, BAD_COUNT), failure.cast("boolean"))
                            .otherwise(F.lit(True)))
    return lines.where(well_formed()).withColumns(_typed_columns()).select(*TYPED_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every malformed record, unchanged, with the first reason it fails.

    One pattern tells the well-formed records, which are nearly all; only the
    others are tested rule by rule.
    """
    reason = F.when(~F.coalesce(well_formed(), F.lit(False)), rejection_reason())
    return (lines.select("record_id", "value", F.explode(F.array(reason)).alias("reason"))
            .where(F.col("reason").isNotNull()))


def write_typed_ngrams(typed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write typed rows as Parquet partitioned by decade, so period filters prune files.

    Range partitioning on (decade, w1, w2) gives each task a contiguous key
    range: about one file per task and decade, sorted row groups for word
    filters, and a very common first word split over several tasks.
    """
    keys = ["decade", "w1", "w2"]
    (typed.withColumn("decade", decade_of("year"))
     .repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode(mode).partitionBy("decade").parquet(path))


def read_typed_ngrams(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows written by :func:`write_typed_ngrams`; nothing is parsed again."""
    return spark.read.parquet(path).select(*TYPED_COLUMNS)


def write_quarantine(rejects: DataFrame, path: str, mode: str = "append") -> None:
    """Append rejected records with their reason to the quarantine table."""
    rejects.write.mode(mode).partitionBy("reason").parquet(path)
