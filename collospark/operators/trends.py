"""How collocations change between periods and how pairs relate within one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.functions.text import century_of
from collospark.operators.ranking import top_within

STEP = 10
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c):
    return F.translate(F.col(c) if isinstance(c, str) else c, _ASCII_UPPER, _ASCII_LOWER)


def trajectories(selected: DataFrame) -> DataFrame:
    """Per (w1, w2) ever selected: first/last decade, count, best score and its decade."""
    return selected.groupBy("w1", "w2").agg(
        F.min("decade").alias("first_decade"),
        F.max("decade").alias("last_decade"),
        F.count("*").cast("int").alias("decades"),
        F.max("npmi").alias("max_npmi"),
        F.min_by("decade", F.struct((-F.col("npmi")).alias("s"), F.col("decade").alias("d")))
        .alias("best_decade"))


def _shifted(df: DataFrame, step: int = STEP) -> DataFrame:
    return df.withColumn("decade", (F.col("decade") + step).cast("int"))


def emerging(selected: DataFrame, scored: DataFrame, kept_decades: DataFrame,
             step: int = STEP) -> DataFrame:
    """Pairs selected in d but not in d - step, where d - step has kept rows."""
    keys = ["decade", "w1", "w2"]
    prev_sel = _shifted(selected.select(*keys), step)
    prev_scored = _shifted(scored.select(*keys, F.col("npmi").alias("prev_npmi")), step)
    has_prev = _shifted(kept_decades.select("decade"), step)
    return (selected.select(*keys, "npmi")
            .join(has_prev, "decade", "left_semi")
            .join(prev_sel, keys, "left_anti")
            .join(prev_scored, keys, "left")
            .select(*keys, "npmi", "prev_npmi"))


def vanishing(selected: DataFrame, scored: DataFrame, kept_decades: DataFrame,
              step: int = STEP) -> DataFrame:
    """Pairs selected in d - step and not in d, where d has kept rows."""
    keys = ["decade", "w1", "w2"]
    was = _shifted(selected.select(*keys, F.col("npmi").alias("prev_npmi")), step)
    return (was.join(kept_decades.select("decade"), "decade", "left_semi")
            .join(selected.select(*keys), keys, "left_anti")
            .join(scored.select(*keys, "npmi"), keys, "left")
            .select(*keys, "prev_npmi", "npmi"))


def partners(selected: DataFrame, k: int = 3) -> DataFrame:
    """For each (decade, w1): its k strongest second words."""
    order = [F.round("npmi", 9).desc(), F.col("w2").asc()]
    return (top_within(selected.select("decade", "w1", "w2", "npmi"), ["decade", "w1"], order, k)
            .select("decade", "w1", "rank", "w2", "npmi"))


def reversed_pairs(scored: DataFrame) -> DataFrame:
    """Pairs scored in both orders within a decade: (decade, a, b, npmi_ab, npmi_ba), a < b."""
    ab = scored.select("decade", F.col("w1").alias("a"), F.col("w2").alias("b"),
                       F.col("npmi").alias("npmi_ab")).where(F.col("a") < F.col("b"))
    ba = scored.select("decade", F.col("w2").alias("a"), F.col("w1").alias("b"),
                       F.col("npmi").alias("npmi_ba")).where(F.col("a") < F.col("b"))
    return ab.join(ba, ["decade", "a", "b"]).select("decade", "a", "b", "npmi_ab", "npmi_ba")


def self_pairs(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col("w1") == F.col("w2"))
            .select("decade", F.col("w1").alias("word"), "c12", "npmi"))


def case_variants(scored: DataFrame) -> DataFrame:
    """Pairs scored under several capitalizations, with the best-scoring form."""
    best = F.min_by(F.struct("w1", "w2"),
                    F.struct((-F.col("npmi")).alias("s"), F.col("w1"), F.col("w2")))
    return (scored.withColumns({"lw1": ascii_lower("w1"), "lw2": ascii_lower("w2")})
            .groupBy("decade", "lw1", "lw2")
            .agg(F.count_distinct("w1", "w2").cast("int").alias("variants"),
                 F.sum("c12").alias("total_c12"), best.alias("_best"))
            .where(F.col("variants") >= 2)
            .select("decade", "lw1", "lw2", "variants", "total_c12",
                    F.col("_best.w1").alias("best_w1"), F.col("_best.w2").alias("best_w2")))


def long_words(rows: DataFrame, min_length: int = 41) -> DataFrame:
    """Words of at least ``min_length`` characters in kept rows, with row and year stats."""
    long1 = F.length("w1") >= min_length
    long2 = F.length("w2") >= min_length
    words = F.array_distinct(F.filter(F.array("w1", "w2"), lambda w: F.length(w) >= min_length))
    return (rows.where(long1 | long2)
            .select(F.explode(words).alias("word"), "occurrences", "year")
            .groupBy("word")
            .agg(F.count("*").alias("rows"), F.sum("occurrences").alias("occurrences"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year"))
            .select("word", F.length("word").alias("length"), "rows", "occurrences",
                    "first_year", "last_year"))


def vocabulary_growth(rows: DataFrame) -> DataFrame:
    """Distinct words per decade and how many of them no earlier decade has."""
    words = (rows.select("decade", F.explode(F.array("w1", "w2")).alias("word"))
             .distinct())
    first = words.groupBy("word").agg(F.min("decade").alias("decade"))
    new = first.groupBy("decade").agg(F.count("*").alias("new_words"))
    total = words.groupBy("decade").agg(F.count("*").alias("words"))
    return (total.join(new, "decade", "left")
            .select("decade", "words", F.coalesce("new_words", F.lit(0)).alias("new_words")))


def company_drift(pairs: DataFrame, step: int = STEP) -> DataFrame:
    """(decade, word, occurrences, prev_occurrences, overlap) for words counted in a decade and the one before.

    ``pairs`` has (decade, w1, w2, c12).  A word's partners are the words that
    follow it and, kept apart, those that precede it; a partner's share is its
    part of the word's occurrences.  ``overlap`` sums the smaller of both
    decades' shares over the partners that they have in common: 1 for the same
    company, 0 for none in common.

    Each pair meets its own count of the decade before, so the pairs of a very
    common word are spread by their partners.
    """
    both = (pairs.select("decade", "w1", "w2", F.col("c12").alias("now"), F.lit(0).cast("bigint").alias("prev"))
            .unionByName(pairs.select((F.col("decade") + step).cast("int").alias("decade"), "w1", "w2",
                                      F.lit(0).cast("bigint").alias("now"), F.col("c12").alias("prev")))
            .groupBy("decade", "w1", "w2").agg(F.sum("now").alias("now"), F.sum("prev").alias("prev")))
    words = both.select("decade", F.explode(F.array("w1", "w2")).alias("word"), "now", "prev")
    totals = (words.groupBy("decade", "word").agg(F.sum("now").alias("occurrences"), F.sum("prev").alias("prev_occurrences"))
              .where((F.col("occurrences") > 0) & (F.col("prev_occurrences") > 0)))
    shared = (words.where((F.col("now") > 0) & (F.col("prev") > 0)).join(totals, ["decade", "word"])
              .groupBy("decade", "word")
              .agg(F.sum(F.least(F.col("now") / F.col("occurrences"), F.col("prev") / F.col("prev_occurrences"))).alias("overlap")))
    return totals.join(shared, ["decade", "word"], "left").select(
        "decade", "word", "occurrences", "prev_occurrences", F.least(F.lit(1.0), F.coalesce("overlap", F.lit(0.0))).alias("overlap"))


def time_scales(pairs: DataFrame, selected: DataFrame) -> DataFrame:
    """Per (century, w1, w2) selected at any scale: how often it is used and selected at each.

    ``pairs`` has (scale, period, w1, w2, c12) for the scales year, decade and
    century, ``selected`` the same keys for the selected pairs.
    """
    keys = ["scale", "period", "w1", "w2"]
    flagged = pairs.join(selected.select(*keys, F.lit(True).alias("_chosen")), keys, "left")
    at = lambda scale, column=None: F.when(F.col("scale") == scale, F.lit(1) if column is None else F.col(column))
    return (flagged.groupBy(century_of("period").alias("century"), "w1", "w2")
            .agg(F.sum(at("century", "c12")).alias("occurrences"), F.coalesce(F.bool_or(at("century", "_chosen")), F.lit(False)).alias("in_century"),
                 F.count(at("decade", "_chosen")).cast("int").alias("decades"), F.count(at("year", "_chosen")).cast("int").alias("years"),
                 F.count(at("decade")).cast("int").alias("decades_used"), F.count(at("year")).cast("int").alias("years_used"))
            .where(F.col("in_century") | (F.col("decades") > 0) | (F.col("years") > 0)))
