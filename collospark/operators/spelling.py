"""Repair of words whose long s was read as f, as in old print (``laft`` for ``last``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: First year of modern print, which has no long s.
MODERN_YEAR = 1820


def word_totals(pairs: DataFrame) -> DataFrame:
    """(word, count): occurrences over all pairs, each position a word fills counting."""
    return (pairs.select(F.explode(F.array("w1", "w2")).alias("word"), "c12")
            .groupBy("word").agg(F.sum("c12").alias("count")))


def long_s_repairs(old_words: DataFrame, modern: DataFrame) -> DataFrame:
    """(word, repaired) for every old word that a more common modern word explains.

    ``old_words`` has a column word, ``modern`` (word, count).  A modern word
    explains an old one if it arises from it by changing one or more lower-case
    f to s and is more common today than the old spelling.  The most common
    one wins, then the smallest.  Both sides meet on the word with every f read
    as s, so no spelling variants are listed, however many f a word has.
    """
    key = lambda c: F.translate(c, "f", "s")
    old = (old_words.select("word").where(F.col("word").contains("f")).distinct()
           .join(modern, "word", "left")
           .select("word", F.coalesce("count", F.lit(0)).alias("own"), key("word").alias("key")))
    new = modern.select(F.col("word").alias("repaired"), "count", key("word").alias("key"))
    # where the new word has an f, the old one has it too; all other letters agree by the key or were an s before
    same_or_f = F.forall(F.arrays_zip(F.split("word", "").alias("a"), F.split("repaired", "").alias("b")),
                         lambda x: (x["a"] == x["b"]) | ((x["a"] == "f") & (x["b"] == "s")))
    fits = old.join(new, "key").where((F.col("word") != F.col("repaired")) & (F.col("count") > F.col("own")) & same_or_f)
    best = F.min_by("repaired", F.struct((-F.col("count")).alias("c"), F.col("repaired").alias("r")))
    return fits.groupBy("word").agg(best.alias("repaired"))


def repair_pairs(pairs: DataFrame, modern_year: int = MODERN_YEAR) -> DataFrame:
    """Pair counts (decade, w1, w2, c12) with the old decades' words repaired, plus ``repaired``.

    ``repaired`` is the part of c12 from pairs in which a word was replaced.
    Decades from ``modern_year`` on decide which spelling is the common one.
    """
    old, new = pairs.where(F.col("decade") < modern_year), pairs.where(F.col("decade") >= modern_year)
    words = old.select(F.explode(F.array("w1", "w2")).alias("word"))
    repairs = long_s_repairs(words, word_totals(new))
    for side in ("w1", "w2"):
        old = (old.join(repairs.select(F.col("word").alias(side), F.col("repaired").alias(f"_{side}")), side, "left"))
    changed = F.col("_w1").isNotNull() | F.col("_w2").isNotNull()
    mended = old.select("decade", F.coalesce("_w1", "w1").alias("w1"), F.coalesce("_w2", "w2").alias("w2"), "c12",
                        F.when(changed, F.col("c12")).otherwise(0).alias("repaired"))
    return (mended.unionByName(new.select("decade", "w1", "w2", "c12", F.lit(0).cast("bigint").alias("repaired")))
            .groupBy("decade", "w1", "w2").agg(F.sum("c12").alias("c12"), F.sum("repaired").alias("repaired")))
