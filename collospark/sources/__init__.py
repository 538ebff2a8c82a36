"""Sources and sinks: raw 2-gram records, stop lists, saved stages, pages, releases."""

from collospark.sources.catalog import read_table
from collospark.sources.ngram_lines import (
    LINE_SCHEMA,
    ingest_ngram_lines,
    parse_ngram_lines,
    read_ngram_sequencefile,
    read_ngram_text,
    rejected_lines,
    write_quarantine,
    write_typed_ngrams,
)
from collospark.sources.stopwords import load_stopwords, read_stopword_file

__all__ = [
    "LINE_SCHEMA", "ingest_ngram_lines", "load_stopwords", "parse_ngram_lines",
    "read_ngram_sequencefile", "read_ngram_text", "read_stopword_file", "read_table",
    "rejected_lines", "write_quarantine", "write_typed_ngrams",
]
