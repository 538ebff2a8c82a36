"""Jobs over scanned page text: 2-gram tables, collocations and re-delivery checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.functions.text import decade_of
from collospark.operators import counts, filters
from collospark.operators.ranking import top_within
from collospark.plans import collocations as coll
from collospark.plans.ingest import english_stopwords
from collospark.sources import pages as pages_src
from collospark.session import cut_lineage
from collospark.sources.catalog import read_table

_PAGE_CTES = r"""
latest AS (
  SELECT page_id, arg_max(volume_id, (ingested_at, scanned_at, text)) AS volume_id,
         arg_max(text, (ingested_at, scanned_at, text)) AS text
  FROM book_pages GROUP BY page_id),
dated AS (
  SELECT v.pub_year AS year, l.text FROM latest l JOIN volumes v USING (volume_id)
  WHERE v.pub_year IS NOT NULL),
toks AS (
  SELECT year, list_filter(regexp_split_to_array(text, '[ \t\r\n]+'), lambda x: x <> '') AS t
  FROM dated),
pb AS (
  SELECT year, t[i] AS w1, t[i + 1] AS w2
  FROM (SELECT year, t, unnest(range(1, len(t))) AS i FROM toks WHERE len(t) >= 2)),
page_bigrams AS (SELECT year, w1, w2, count(*) AS occurrences FROM pb GROUP BY ALL)"""

PAGE_BIGRAMS_SQL = "WITH " + _PAGE_CTES + "\nSELECT * FROM page_bigrams"

PAGE_COLLOCATIONS_SQL = "WITH " + _PAGE_CTES + r""",
stop_eng AS (
  SELECT DISTINCT regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
  FROM stopword_lists WHERE lang = 'eng'),
clean AS (
  SELECT CAST(year - (year % 10) AS INTEGER) AS decade, w1, w2, occurrences FROM page_bigrams
  WHERE regexp_full_match(w1, '[a-zA-Z]+') AND regexp_full_match(w2, '[a-zA-Z]+')
    AND w1 NOT IN (SELECT word FROM stop_eng) AND w2 NOT IN (SELECT word FROM stop_eng)),
pairs AS (SELECT decade, w1, w2, CAST(sum(occurrences) AS BIGINT) AS c12 FROM clean GROUP BY ALL),
stats AS (
  SELECT *, CAST(sum(c12) OVER (PARTITION BY decade) AS BIGINT) AS n,
            CAST(sum(c12) OVER (PARTITION BY decade, w1) AS BIGINT) AS c1,
            CAST(sum(c12) OVER (PARTITION BY decade, w2) AS BIGINT) AS c2
  FROM pairs),
scored AS (
  SELECT *, (ln(c12) + ln(n) - ln(c1) - ln(c2)) / -ln(c12 / n) AS npmi FROM stats
  WHERE c12 >= 2 AND NOT (c12 = c1 AND c12 = c2) AND c12 <> n
    AND CAST(c12 AS HUGEINT) * n <> CAST(c1 AS HUGEINT) * c2),
rel AS (
  SELECT *, CASE WHEN sum(npmi) OVER w <> 0 THEN npmi / sum(npmi) OVER w
                 WHEN npmi > 0 THEN 'inf'::DOUBLE WHEN npmi < 0 THEN '-inf'::DOUBLE
                 ELSE 'nan'::DOUBLE END AS rel_npmi
  FROM scored WINDOW w AS (PARTITION BY decade))
SELECT decade, w1, w2, npmi FROM rel
WHERE npmi >= 0.5 OR (NOT isnan(rel_npmi) AND rel_npmi >= 0.001)"""

DUPLICATE_PAGE_SCANS_SQL = """
SELECT page_id, count(*) AS deliveries, count(DISTINCT text) AS distinct_texts,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT text) > 1 AS text_changed
FROM book_pages GROUP BY page_id HAVING count(*) > 1"""

COLLOCATION_CONCORDANCE_SQL = "WITH sel AS (" + coll.EXTRACT_COLLOCATIONS_SQL + r"""),
latest AS (
  SELECT page_id, arg_max(volume_id, (ingested_at, scanned_at, text)) AS volume_id,
         arg_max(text, (ingested_at, scanned_at, text)) AS text
  FROM book_pages GROUP BY page_id),
toks AS (
  SELECT page_id, l.volume_id, CAST(v.pub_year - (v.pub_year % 10) AS INTEGER) AS decade,
         list_filter(regexp_split_to_array(text, '[ \t\r\n]+'), lambda x: x <> '') AS t
  FROM latest l JOIN volumes v USING (volume_id) WHERE v.pub_year IS NOT NULL),
places AS (SELECT *, unnest(range(1, len(t))) AS i FROM toks WHERE len(t) >= 2)
SELECT p.page_id, CAST(i AS INTEGER) AS position, p.volume_id, p.decade, t[i] AS w1, t[i + 1] AS w2,
       array_to_string(t[greatest(i - 5, 1):i - 1], ' ') AS left_context, array_to_string(t[i + 2:i + 6], ' ') AS right_context
FROM places p JOIN sel s ON s.decade = p.decade AND s.w1 = t[i] AND s.w2 = t[i + 1]"""

BOOK_DATING_SQL = coll._scoring_ctes() + r""",
latest AS (
  SELECT page_id, arg_max(volume_id, (ingested_at, scanned_at, text)) AS volume_id,
         arg_max(text, (ingested_at, scanned_at, text)) AS text
  FROM book_pages GROUP BY page_id),
toks AS (
  SELECT volume_id, list_filter(regexp_split_to_array(text, '[ \t\r\n]+'), lambda x: x <> '') AS t FROM latest SEMI JOIN volumes USING (volume_id)),
m AS (SELECT volume_id, w1, w2, count(*) AS m
      FROM (SELECT volume_id, t[i] AS w1, t[i + 1] AS w2 FROM (SELECT *, unnest(range(1, len(t))) AS i FROM toks WHERE len(t) >= 2)) GROUP BY ALL),
d AS (SELECT decade, sum(c12)::DOUBLE AS n FROM stats GROUP BY decade HAVING sum(c12) > 0),
a AS (SELECT w1, w2, sum(c12) / (SELECT sum(n) FROM d) AS share FROM stats GROUP BY ALL HAVING sum(c12) > 0),
f AS (SELECT m.volume_id, d.decade, sum(m.m) AS pairs, sum(m.m * ln((coalesce(s.c12 / d.n, 0) + a.share) / 2)) AS fit
      FROM m JOIN a USING (w1, w2) CROSS JOIN d LEFT JOIN stats s ON s.decade = d.decade AND s.w1 = m.w1 AND s.w2 = m.w2 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY volume_id ORDER BY round(fit, 6) DESC, decade) AS place FROM f)
SELECT volume_id, v.pub_year, CAST(pairs AS BIGINT) AS pairs, decade AS best_decade, fit FROM r JOIN volumes v USING (volume_id) WHERE place = 1"""


def clean_page_rows(bigrams: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Page 2-gram counts with their decade, ASCII words only, English stop words removed."""
    rows = bigrams.withColumn("decade", decade_of("year"))
    return filters.remove_stopwords(filters.filter_alphabetic(rows), stopwords)


def page_bigrams(spark: SparkSession, base: str) -> DataFrame:
    """2-gram counts by publication year from the latest delivery of every page."""
    return pages_src.page_bigram_counts(read_table(spark, base, "book_pages"),
                                        read_table(spark, base, "volumes"))


def page_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Per-decade collocations of scanned page text."""
    rows = clean_page_rows(page_bigrams(spark, base), english_stopwords(spark, base))
    return coll.collocations_of(rows)


def duplicate_page_scans(spark: SparkSession, base: str) -> DataFrame:
    """Pages delivered more than once, re-deliveries told apart from rescans."""
    return pages_src.duplicate_scans(read_table(spark, base, "book_pages"))


def collocation_concordance(spark: SparkSession, base: str) -> DataFrame:
    """Each place in the scanned pages where a collocation of the page's decade occurs, in its context."""
    pages = pages_src.dated_pages(read_table(spark, base, "book_pages"), read_table(spark, base, "volumes"))
    return pages_src.concordance(cut_lineage(pages.withColumn("decade", decade_of("year"))), coll.extract_collocations(spark, base))


def date_books(pairs: DataFrame, stats: DataFrame) -> DataFrame:
    """(volume_id, pairs, best_decade, fit): the decade whose pair counts fit each volume best.

    ``pairs`` has (volume_id, w1, w2, times), ``stats`` (decade, w1, w2, c12).
    With share(d) a pair's part of a decade and share its part of all decades,
    fit(d) sums ln((share(d) + share) / 2) over the volume's pairs.  That is
    ln(share / 2) for each pair, whatever the decade, plus ln(1 + share(d) / share)
    for the decades that have the pair, so only those are joined.  Of fits
    equal to 6 decimals the earliest decade wins.
    """
    counted = stats.where(F.col("c12") > 0)
    decades = counted.groupBy("decade").agg(F.sum("c12").alias("n"))
    everywhere = counted.groupBy("w1", "w2").agg(F.sum("c12").alias("_all"))
    total = decades.agg(F.sum("n").alias("_total"))
    known = cut_lineage(pairs.join(everywhere, ["w1", "w2"]).join(F.broadcast(total)).withColumn("share", F.col("_all") / F.col("_total")))   # one row
    base = known.groupBy("volume_id").agg(F.sum("times").alias("pairs"), F.sum(F.col("times") * F.log(F.col("share") / 2)).alias("_base"))
    gains = (known.select("volume_id", "w1", "w2", "times", "share").join(counted, ["w1", "w2"]).join(F.broadcast(decades), "decade")     # one row per decade
             .groupBy("volume_id", "decade").agg(F.sum(F.col("times") * F.log1p(F.col("c12") / F.col("n") / F.col("share"))).alias("_gain")))
    fits = gains.join(base, "volume_id").withColumn("fit", F.col("_base") + F.col("_gain"))
    best = top_within(fits, ["volume_id"], [F.round("fit", 6).desc(), F.col("decade").asc()], 1)
    return best.select("volume_id", "pairs", F.col("decade").alias("best_decade"), "fit")


def book_dating(spark: SparkSession, base: str) -> DataFrame:
    """For every volume with known pairs, the decade that its wording fits best, beside its stated year."""
    volumes = read_table(spark, base, "volumes").select("volume_id", "pub_year")
    pages = pages_src.latest_delivery(read_table(spark, base, "book_pages"))
    pairs = pages_src.adjacent_pairs(pages.join(volumes, "volume_id", "left_semi"), keep=["volume_id"])
    times = pairs.groupBy("volume_id", "w1", "w2").agg(F.count("*").alias("times"))
    dated = date_books(times, cut_lineage(counts.pair_counts(coll.clean_rows(spark, base))))
    return dated.join(volumes, "volume_id").select("volume_id", "pub_year", "pairs", "best_decade", "fit")
