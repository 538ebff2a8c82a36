"""Word filters applied to typed 2-gram rows before counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.functions.text import ascii_word, decade_of, hebrew_word
from collospark.operators.joins import without_words

# Word test of each language, by the prefix of its corpus or stop-list name.
LANGUAGE_WORD_TESTS = {"eng": ascii_word, "heb": hebrew_word}


def filter_alphabetic(rows: DataFrame, test=ascii_word) -> DataFrame:
    """Rows whose w1 and w2 both pass the word test (ASCII letters by default)."""
    return rows.where(test("w1") & test("w2"))


def remove_stopwords(rows: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Rows where neither w1 nor w2 is a stop word; exact, case-sensitive match."""
    return without_words(rows, stopwords)


def clean_bigrams(typed: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Alphabetic, stop-word-free rows with their decade; occurrences = match_count."""
    kept = remove_stopwords(filter_alphabetic(typed), stopwords)
    return kept.select(
        "record_id", decade_of("year").alias("decade"), "year", "w1", "w2",
        F.col("match_count").alias("occurrences"))


def filter_language(counts: DataFrame, stopwords: DataFrame,
                    languages: dict | None = None) -> DataFrame:
    """Rows whose words belong to their corpus's language and are not its stop words.

    ``counts`` has a ``corpus`` column whose name starts with a language code
    (``eng-us``, ``heb-all``); ``stopwords`` has (lang, word).  Each language's
    word test and stop list apply to its own corpora only.
    """
    tests = languages or LANGUAGE_WORD_TESTS
    parts = []
    for lang, test in tests.items():
        rows = counts.where(F.col("corpus").startswith(lang))
        rows = filter_alphabetic(rows, test)
        rows = remove_stopwords(rows, stopwords.where(F.col("lang") == lang))
        parts.append(rows)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
