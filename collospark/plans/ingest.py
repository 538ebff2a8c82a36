"""Ingest jobs: typed 2-gram rows, quarantine, stop lists, samples and filter losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.functions.text import ascii_word
from collospark.sources import ngram_lines as lines_src
from collospark.sources.catalog import read_table
from collospark.sources.stopwords import load_stopwords as clean_stopwords
from collospark.sources.stopwords import stopword_list_audit as audit_stopwords

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20090715

# DuckDB: raw records parsed into fields, tokens, typed values and a reason.
PARSED_LINES_CTE = r"""
parsed_f AS (
  SELECT record_id, value,
         string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
  FROM ngram_lines),
parsed_t AS (
  SELECT *, string_split(regexp_replace(f[1], ' +$', ''), ' ') AS t FROM parsed_f),
parsed AS (
  SELECT record_id, value, t[1] AS w1, t[2] AS w2,
    CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS match_count,
    CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS page_count,
    CASE WHEN regexp_full_match(f[5], '[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS volume_count,
    len(f) AS nf, len(t) AS nt
  FROM parsed_t),
classified AS (
  SELECT *, CASE WHEN nf < 3 THEN 'too few fields'
                 WHEN nt <> 2 THEN 'not two words'
                 WHEN year IS NULL THEN 'bad year'
                 WHEN match_count IS NULL THEN 'bad count' END AS reason
  FROM parsed),
typed AS (
  SELECT record_id, w1, w2, year, match_count, page_count, volume_count
  FROM classified WHERE reason IS NULL)"""

# DuckDB: the English stop list, trimmed of characters up to U+0020.
ENG_STOPWORDS_CTE = r"""
stop_eng AS (
  SELECT DISTINCT regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
  FROM stopword_lists WHERE lang = 'eng')"""

INGEST_NGRAM_LINES_SQL = "WITH " + PARSED_LINES_CTE + "\nSELECT * FROM typed"

REJECTED_LINES_SQL = ("WITH " + PARSED_LINES_CTE
                      + "\nSELECT record_id, value, reason FROM classified WHERE reason IS NOT NULL")

LOAD_STOPWORDS_SQL = r"""
SELECT DISTINCT lang, regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
FROM stopword_lists
WHERE regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''"""

STOPWORD_LIST_AUDIT_SQL = r"""
WITH t AS (
  SELECT lang, line_no, entry,
         regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
  FROM stopword_lists),
f AS (SELECT lang, word, min(line_no) AS first_line FROM t WHERE word <> '' GROUP BY 1, 2)
SELECT t.lang, count(*) AS lines,
       count(*) FILTER (WHERE t.word = '') AS blank,
       count(*) FILTER (WHERE t.word <> '' AND t.word <> t.entry) AS padded,
       count(*) FILTER (WHERE t.word <> '' AND t.line_no > f.first_line) AS repeated,
       count(DISTINCT t.word) FILTER (WHERE t.word <> '') AS words,
       count(DISTINCT t.word) FILTER (WHERE t.word <> '' AND regexp_matches(t.word, '[^\x00-\x7F]'))
         AS non_ascii
FROM t LEFT JOIN f ON t.lang = f.lang AND t.word = f.word
GROUP BY t.lang"""

FILTER_LOSS_BREAKDOWN_SQL = ("WITH " + PARSED_LINES_CTE + "," + ENG_STOPWORDS_CTE + r""",
why AS (
  SELECT CASE WHEN reason IS NOT NULL THEN reason
              WHEN NOT (regexp_full_match(w1, '[a-zA-Z]+') AND regexp_full_match(w2, '[a-zA-Z]+'))
                THEN 'not alphabetic'
              WHEN w1 IN (SELECT word FROM stop_eng) OR w2 IN (SELECT word FROM stop_eng)
                THEN 'stop word'
              ELSE 'kept' END AS reason,
         CASE WHEN reason IS NULL THEN match_count END AS occ
  FROM classified)
SELECT reason, count(*) AS rows, CAST(sum(occ) AS BIGINT) AS occurrences FROM why GROUP BY reason""")


def english_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned English stop list of the folder's stopword_lists table."""
    return clean_stopwords(read_table(spark, base, "stopword_lists"), "eng")


def typed_ngrams(spark: SparkSession, base: str) -> DataFrame:
    return lines_src.ingest_ngram_lines(read_table(spark, base, "ngram_lines"))


def ingest_ngram_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed 2-gram rows of every well-formed raw record, repeats kept."""
    return typed_ngrams(spark, base)


def rejected_lines(spark: SparkSession, base: str) -> DataFrame:
    """Malformed raw records with the first reason they fail."""
    return lines_src.rejected_lines(read_table(spark, base, "ngram_lines"))


def load_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Clean stop words of every language: (lang, word)."""
    return clean_stopwords(read_table(spark, base, "stopword_lists"))


def stopword_list_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per language: blank, padded, repeated and non-ASCII stop-list entries."""
    return audit_stopwords(read_table(spark, base, "stopword_lists"))


def sample_ngram_lines(spark: SparkSession, base: str, fraction: float = SAMPLE_FRACTION,
                       seed: int = SAMPLE_SEED) -> DataFrame:
    """A Bernoulli sample of the raw records: each row kept with probability ``fraction``.

    Every row, exact copies included, has its own draw: a hash of the seed, the
    file's name and the row's place in it.  The sample needs no shuffle and
    does not depend on how many cores or tasks read the files.
    """
    raw = read_table(spark, base, "ngram_lines")
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    return raw.where(draw < F.lit(int(fraction * (1 << 40))))


def filter_loss_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Rows and occurrences removed by each rejection reason and word filter."""
    parsed = lines_src.parse_ngram_lines(read_table(spark, base, "ngram_lines"))
    stop = english_stopwords(spark, base)
    words = stop.select("word")
    flagged = (parsed
               .join(words.select(F.col("word").alias("w1"), F.lit(True).alias("_s1")), "w1", "left")
               .join(words.select(F.col("word").alias("w2"), F.lit(True).alias("_s2")), "w2", "left"))
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
               .when(~(ascii_word("w1") & ascii_word("w2")), F.lit("not alphabetic"))
               .when(F.col("_s1").isNotNull() | F.col("_s2").isNotNull(), F.lit("stop word"))
               .otherwise(F.lit("kept")))
    return (flagged.select(reason.alias("reason"),
                           F.when(F.col("reason").isNull(), F.col("match_count")).alias("occ"))
            .groupBy("reason")
            .agg(F.count("*").alias("rows"), F.sum("occ").alias("occurrences")))
