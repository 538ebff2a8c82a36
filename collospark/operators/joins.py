"""Lookup joins; Spark measures the lookup side and broadcasts it if its bytes allow."""

from __future__ import annotations

from pyspark.sql import DataFrame


def without_words(df: DataFrame, words: DataFrame, columns=("w1", "w2")) -> DataFrame:
    """Rows of ``df`` where none of ``columns`` equals a ``word`` of ``words`` (exact match)."""
    lookup = words.select("word").distinct()
    for name in columns:
        df = df.join(lookup.withColumnRenamed("word", name), name, "left_anti")
    return df
