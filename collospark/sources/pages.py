"""Scanned pages: choosing one delivery per page and cutting text into 2-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tokens are maximal runs of characters other than space, tab, CR and LF.
TOKEN_SEPARATORS = "[ \\t\\r\\n]+"


def latest_delivery(pages: DataFrame) -> DataFrame:
    """One row per page_id: latest ingested_at, then latest scanned_at, then greatest text."""
    pick = F.max_by(F.struct("volume_id", "page_no", "scanned_at", "ingested_at", "text"),
                    F.struct("ingested_at", "scanned_at", "text"))
    return (pages.groupBy("page_id").agg(pick.alias("_p"))
            .select("page_id", "_p.*"))


def first_delivery(pages: DataFrame) -> DataFrame:
    """One row per page_id: earliest ingested_at, then earliest scanned_at, then smallest text."""
    pick = F.min_by(F.struct("volume_id", "page_no", "scanned_at", "ingested_at", "text"),
                    F.struct("ingested_at", "scanned_at", "text"))
    return (pages.groupBy("page_id").agg(pick.alias("_p"))
            .select("page_id", "_p.*"))


def tokens(text) -> F.Column:
    """The page's tokens in order; case, punctuation and Unicode kept."""
    parts = F.split(F.col(text) if isinstance(text, str) else text, TOKEN_SEPARATORS, -1)
    return F.filter(parts, lambda t: t != "")


def adjacent_pairs(df: DataFrame, text: str = "text", keep=()) -> DataFrame:
    """One row (w1, w2) per two adjacent tokens of ``text``, across line breaks."""
    toks = df.select(*keep, tokens(text).alias("_t"))
    pairs = F.arrays_zip(F.slice("_t", 1, F.greatest(F.size("_t") - 1, F.lit(0))),
                         F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0))))
    return (toks.where(F.size("_t") >= 2)
            .select(*keep, F.explode(pairs).alias("_p"))
            .select(*keep, F.col("_p.0").alias("w1"), F.col("_p.1").alias("w2")))


def dated_pages(pages: DataFrame, volumes: DataFrame) -> DataFrame:
    """(page_id, volume_id, year, text): the latest delivery of each page whose volume has a publication year."""
    years = volumes.where(F.col("pub_year").isNotNull()).select("volume_id", F.col("pub_year").alias("year"))
    return latest_delivery(pages).join(years, "volume_id").select("page_id", "volume_id", "year", "text")


def page_bigram_counts(pages: DataFrame, volumes: DataFrame) -> DataFrame:
    """(year, w1, w2, occurrences) from the latest delivery of each page.

    Pages without a volume or publication year are dropped.  The volume join
    runs on one row per page, before the text is cut into pairs.
    """
    return (adjacent_pairs(dated_pages(pages, volumes).select("year", "text"), keep=["year"]).groupBy("year", "w1", "w2")
            .agg(F.count("*").alias("occurrences")))


def duplicate_scans(pages: DataFrame) -> DataFrame:
    """Pages delivered more than once: deliveries, distinct texts, first and last arrival."""
    per_page = (pages.groupBy("page_id")
                .agg(F.count("*").alias("deliveries"),
                     F.min("ingested_at").alias("first_ingested_at"),
                     F.max("ingested_at").alias("last_ingested_at"))
                .where(F.col("deliveries") > 1))
    # Only the texts of repeated pages travel to the distinct count.
    texts = (pages.join(per_page.select("page_id"), "page_id", "left_semi")
             .groupBy("page_id").agg(F.count_distinct("text").alias("distinct_texts")))
    return (per_page.join(texts, "page_id")
            .select("page_id", "deliveries", "distinct_texts", "first_ingested_at",
                    "last_ingested_at", (F.col("distinct_texts") > 1).alias("text_changed")))


def bigrams_from_text(docs: DataFrame, text: str = "text", period: str = "year") -> DataFrame:
    """(period, w1, w2, occurrences) from any table of texts with a period column.

    Tokens and adjacent pairs are as for pages; every document counts once.
    """
    return (adjacent_pairs(docs.select(period, text), text=text, keep=[period])
            .groupBy(period, "w1", "w2").agg(F.count("*").alias("occurrences")))


def concordance(pages: DataFrame, pairs: DataFrame, context: int = 5) -> DataFrame:
    """Every place where a page has one of ``pairs`` as neighbouring tokens, with the tokens around it.

    ``pages`` has (page_id, volume_id, decade, text), one row per page, and
    ``pairs`` (decade, w1, w2).  Returns page_id, position (of w1 among the
    page's tokens, from 1), volume_id, decade, w1, w2, left_context and
    right_context: up to ``context`` tokens each, joined by single spaces.

    Places are matched as narrow rows without text; only the pages that have
    any are read again for the words around them.
    """
    cut = pages.select("page_id", "volume_id", "decade", tokens("text").alias("_t"))
    places = (cut.where(F.size("_t") >= 2)
              .select("page_id", "decade", F.posexplode(F.slice("_t", 1, F.size("_t") - 1)).alias("_i", "w1"), "_t")
              .select("page_id", "decade", (F.col("_i") + 1).alias("position"), "w1", F.get("_t", F.col("_i") + 1).alias("w2")))
    found = (places.join(pairs.select("decade", "w1", "w2").distinct(), ["decade", "w1", "w2"], "left_semi")
             .select("page_id", "position"))
    at = F.col("position")
    start = F.greatest(at - context, F.lit(1))
    return (cut.join(found, "page_id")
            .select("page_id", "position", "volume_id", "decade", F.get("_t", at - 1).alias("w1"), F.get("_t", at).alias("w2"),
                    F.array_join(F.slice("_t", start, at - start), " ").alias("left_context"),
                    F.array_join(F.slice("_t", at + 2, F.lit(context)), " ").alias("right_context")))
