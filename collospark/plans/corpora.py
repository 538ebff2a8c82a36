"""Jobs over typed counts of several corpora and releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.functions.scores import log_likelihood
from collospark.functions.text import decade_of
from collospark.operators import filters
from collospark.plans import collocations as coll
from collospark.sources import releases
from collospark.sources.catalog import read_table
from collospark.sources.stopwords import load_stopwords as clean_stopwords

CORPUS_DECADE = ["corpus", "decade"]

_CURRENT_CTE = r"""
u AS (SELECT * FROM bigram_counts
      WHERE w2 IS NOT NULL AND year IS NOT NULL AND match_count IS NOT NULL),
cur AS (
  SELECT corpus, w1, w2, year, max(version) AS version FROM u GROUP BY ALL),
current AS (
  SELECT corpus, w1, w2, year, version, CAST(sum(u.match_count) AS BIGINT) AS match_count
  FROM u JOIN cur USING (corpus, w1, w2, year, version) GROUP BY ALL),
stops AS (
  SELECT DISTINCT lang, regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
  FROM stopword_lists),
lang_rows AS (
  SELECT corpus, CAST(year - (year % 10) AS INTEGER) AS decade, year, w1, w2, match_count
  FROM current
  WHERE (corpus LIKE 'eng%' AND regexp_full_match(w1, '[a-zA-Z]+')
         AND regexp_full_match(w2, '[a-zA-Z]+')
         AND w1 NOT IN (SELECT word FROM stops WHERE lang = 'eng')
         AND w2 NOT IN (SELECT word FROM stops WHERE lang = 'eng'))
     OR (corpus LIKE 'heb%' AND regexp_full_match(w1, '[\x{05D0}-\x{05EA}]+')
         AND regexp_full_match(w2, '[\x{05D0}-\x{05EA}]+')
         AND w1 NOT IN (SELECT word FROM stops WHERE lang = 'heb')
         AND w2 NOT IN (SELECT word FROM stops WHERE lang = 'heb')))"""

CORPUS_RELEASE_UPSERT_SQL = "WITH " + _CURRENT_CTE + "\nSELECT * FROM current"

RELEASE_COUNT_CHANGES_SQL = r"""
WITH u AS (SELECT * FROM bigram_counts
           WHERE w2 IS NOT NULL AND year IS NOT NULL AND match_count IS NOT NULL)
SELECT corpus, w1, w2, year,
       CAST(sum(match_count) FILTER (WHERE version = '20090715') AS BIGINT) AS old_count,
       CAST(sum(match_count) FILTER (WHERE version = '20120701') AS BIGINT) AS new_count,
       CAST(sum(match_count) FILTER (WHERE version = '20120701')
            - sum(match_count) FILTER (WHERE version = '20090715') AS BIGINT) AS change
FROM u GROUP BY ALL
HAVING count(*) FILTER (WHERE version = '20090715') > 0
   AND count(*) FILTER (WHERE version = '20120701') > 0"""

FILTER_LANGUAGE_SQL = "WITH " + _CURRENT_CTE + "\nSELECT * FROM lang_rows"

_CORPUS_SCORED = "WITH " + _CURRENT_CTE + """,
pairs AS (SELECT corpus, decade, w1, w2, CAST(sum(match_count) AS BIGINT) AS c12
          FROM lang_rows GROUP BY ALL),
stats AS (
  SELECT *, CAST(sum(c12) OVER (PARTITION BY corpus, decade) AS BIGINT) AS n,
            CAST(sum(c12) OVER (PARTITION BY corpus, decade, w1) AS BIGINT) AS c1,
            CAST(sum(c12) OVER (PARTITION BY corpus, decade, w2) AS BIGINT) AS c2
  FROM pairs),
scored AS (
  SELECT *, (ln(c12) + ln(n) - ln(c1) - ln(c2)) / -ln(c12 / n) AS npmi FROM stats
  WHERE c12 >= 2 AND NOT (c12 = c1 AND c12 = c2) AND c12 <> n
    AND CAST(c12 AS HUGEINT) * n <> CAST(c1 AS HUGEINT) * c2),
rel AS (
  SELECT *, CASE WHEN sum(npmi) OVER w <> 0 THEN npmi / sum(npmi) OVER w
                 WHEN npmi > 0 THEN 'inf'::DOUBLE WHEN npmi < 0 THEN '-inf'::DOUBLE
                 ELSE 'nan'::DOUBLE END AS rel_npmi
  FROM scored WINDOW w AS (PARTITION BY corpus, decade)),
sel AS (SELECT corpus, decade, w1, w2, npmi FROM rel
        WHERE npmi >= 0.5 OR (NOT isnan(rel_npmi) AND rel_npmi >= 0.001))"""

COLLOCATIONS_BY_CORPUS_SQL = _CORPUS_SCORED + "\nSELECT * FROM sel"

SHARED_GENRE_COLLOCATIONS_SQL = _CORPUS_SCORED + """
SELECT a.decade, a.w1, a.w2, a.npmi AS npmi_us, b.npmi AS npmi_fiction
FROM sel a JOIN sel b ON a.decade = b.decade AND a.w1 = b.w1 AND a.w2 = b.w2
WHERE a.corpus = 'eng-us' AND b.corpus = 'eng-fiction'"""

FICTION_MARKERS_SQL = "WITH " + _CURRENT_CTE + """,
c AS (
  SELECT decade, w1, w2, CAST(coalesce(sum(match_count) FILTER (WHERE corpus = 'eng-fiction'), 0) AS BIGINT) AS f,
         CAST(coalesce(sum(match_count) FILTER (WHERE corpus = 'eng-us'), 0) AS BIGINT) AS u
  FROM lang_rows WHERE corpus IN ('eng-fiction', 'eng-us') GROUP BY ALL),
n AS (SELECT decade, sum(f)::DOUBLE AS nf, sum(u)::DOUBLE AS nu FROM c GROUP BY decade HAVING sum(f) > 0 AND sum(u) > 0),
g AS (
  SELECT *, 2 * (CASE WHEN f > 0 THEN f * ln(f * (nf + nu) / (nf * (f + u))) ELSE 0 END
                 + CASE WHEN u > 0 THEN u * ln(u * (nf + nu) / (nu * (f + u))) ELSE 0 END
                 + CASE WHEN nf > f THEN (nf - f) * ln((nf - f) * (nf + nu) / (nf * (nf + nu - f - u))) ELSE 0 END
                 + CASE WHEN nu > u THEN (nu - u) * ln((nu - u) * (nf + nu) / (nu * (nf + nu - f - u))) ELSE 0 END) AS log_likelihood
  FROM c JOIN n USING (decade))
SELECT decade, w1, w2, f AS fiction_count, u AS us_count, log_likelihood,
       CASE WHEN f / nf > u / nu THEN 'eng-fiction' ELSE 'eng-us' END AS typical_of
FROM g WHERE log_likelihood >= 15.13"""

FICTION, GENERAL = "eng-fiction", "eng-us"
#: Log-likelihood that one pair in 10,000 reaches by chance.
MARKED = 15.13


def _language_rows(spark: SparkSession, base: str) -> DataFrame:
    current = releases.current_counts(read_table(spark, base, "bigram_counts"))
    stop = clean_stopwords(read_table(spark, base, "stopword_lists"))
    kept = filters.filter_language(current, stop)
    return kept.select("corpus", decade_of("year").alias("decade"), "year", "w1", "w2",
                       "match_count")


def corpus_release_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current counts: per 2-gram and year, the newest release's count."""
    return releases.current_counts(read_table(spark, base, "bigram_counts"))


def release_count_changes(spark: SparkSession, base: str) -> DataFrame:
    """Count changes between the two releases where both have the key."""
    return releases.release_changes(read_table(spark, base, "bigram_counts"))


def filter_language(spark: SparkSession, base: str) -> DataFrame:
    """Current counts whose words fit their corpus's language and stop list."""
    return _language_rows(spark, base)


def collocations_by_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Collocations scored per (corpus, decade) against that corpus's own totals."""
    rows = _language_rows(spark, base).withColumnRenamed("match_count", "occurrences")
    return coll.collocations_of(rows, CORPUS_DECADE)


def shared_genre_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Pairs selected in both English corpora in the same decade, with both scores."""
    sel = collocations_by_corpus(spark, base)
    us = sel.where(F.col("corpus") == "eng-us").select(
        "decade", "w1", "w2", F.col("npmi").alias("npmi_us"))
    fiction = sel.where(F.col("corpus") == "eng-fiction").select(
        "decade", "w1", "w2", F.col("npmi").alias("npmi_fiction"))
    return us.join(fiction, ["decade", "w1", "w2"])


def marked_pairs(rows: DataFrame, one: str, other: str, least: float = MARKED) -> DataFrame:
    """Pairs whose share of a decade differs between two corpora beyond chance.

    ``rows`` has (corpus, decade, w1, w2, match_count).  Returns decade, w1,
    w2, one_count, other_count, log_likelihood and typical_of, the corpus in
    which the pair's share is greater, for decades that both corpora have.
    """
    count = lambda corpus: F.coalesce(F.sum(F.when(F.col("corpus") == corpus, F.col("match_count"))), F.lit(0))
    pairs = (rows.where(F.col("corpus").isin(one, other)).groupBy("decade", "w1", "w2")
             .agg(count(one).alias("one_count"), count(other).alias("other_count")))
    totals = (pairs.groupBy("decade").agg(F.sum("one_count").alias("_one"), F.sum("other_count").alias("_other"))
              .where((F.col("_one") > 0) & (F.col("_other") > 0)))
    share = F.col("one_count") / F.col("_one") > F.col("other_count") / F.col("_other")
    return (pairs.where((F.col("one_count") > 0) | (F.col("other_count") > 0))
            .join(F.broadcast(totals), "decade")                             # one row per decade
            .withColumn("log_likelihood", log_likelihood("one_count", F.col("one_count") + F.col("other_count"), "_one", F.col("_one") + F.col("_other")))
            .where(F.col("log_likelihood") >= least)
            .select("decade", "w1", "w2", "one_count", "other_count", "log_likelihood", F.when(share, one).otherwise(other).alias("typical_of")))


def fiction_markers(spark: SparkSession, base: str) -> DataFrame:
    """Pairs used far more, or far less, in fiction than in general English of the same decade."""
    return (marked_pairs(_language_rows(spark, base), FICTION, GENERAL)
            .withColumnsRenamed({"one_count": "fiction_count", "other_count": "us_count"}))
