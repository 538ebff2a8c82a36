"""Command line: run the full collocation job, or single steps of it.

    python -m collospark ingest INPUT OUT [--format text|sequencefile]
    python -m collospark extract INPUT OUT MIN_NPMI REL_MIN_NPMI [--period-years N]
                                 [--format tables|text|sequencefile|typed] [--stopwords FILE]
    python -m collospark select SCORES OUT MIN_NPMI REL_MIN_NPMI

``ingest`` parses raw records once and writes them as a typed Parquet table by
decade, which ``extract --format typed`` reads from then on.
By default INPUT is a folder with ngram_lines.parquet and stopword_lists.parquet.
With another format it holds the records themselves, and FILE lists one stop
word per line.  SCORES holds saved lines ``decade w1 w2<TAB>npmi`` of all scored
pairs.  OUT receives lines of the same form, each period contiguous, strongest
first; an existing OUT is refused.  Thresholds must be decimal numbers (``0.5``,
``1e-3``); ``NaN`` or ``0,5`` are rejected before any work starts.
"""

from __future__ import annotations

import argparse
import re
import sys

from collospark.sources.stages import DECIMAL_NUMBER

_NUMBER = re.compile(DECIMAL_NUMBER.replace(r"\A", "^").replace(r"\z", r"\Z"))


def threshold(text: str) -> float:
    value = text.strip(" \t\r\n")
    if not _NUMBER.match(value):
        raise argparse.ArgumentTypeError(f"not a number: {text!r}")
    return float(value)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="collospark")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("extract", help="select and rank the collocations of every period")
    again = sub.add_parser("select", help="select and rank saved scores with new thresholds")
    ingest = sub.add_parser("ingest", help="write raw records as a typed Parquet table")
    run.add_argument("input")
    ingest.add_argument("input")
    ingest.add_argument("out")
    ingest.add_argument("--format", choices=["text", "sequencefile"], default="text")
    again.add_argument("scores")
    for command in (run, again):
        command.add_argument("out")
        command.add_argument("min_npmi", type=threshold)
        command.add_argument("rel_min_npmi", type=threshold)
    run.add_argument("--format", choices=["tables", "text", "sequencefile", "typed"], default="tables")
    run.add_argument("--stopwords", help="stop-list file; needed for all formats but tables")
    run.add_argument("--period-years", type=int, default=10,
                     help="period width in years: 10 for decades, 100 for centuries, 1 for years")
    args = parser.parse_args(argv)
    if args.command == "extract" and (args.format == "tables") == bool(args.stopwords):
        parser.error("--stopwords goes with --format text, sequencefile or typed")

    from collospark.functions.text import period_of
    from collospark.operators import filters, ranking, scoring
    from collospark.plans import collocations as coll
    from collospark.session import build_session
    from collospark.sources import ngram_lines, stopwords
    from collospark.sources.stages import SCORES, read_stage_text, write_ranked_lines

    spark = build_session()
    readers = {"text": ngram_lines.read_ngram_text, "sequencefile": ngram_lines.read_ngram_sequencefile}
    typed = lambda: (ngram_lines.read_typed_ngrams(spark, args.input) if args.format == "typed"
                     else ngram_lines.ingest_ngram_lines(readers[args.format](spark, args.input)))
    if args.command == "ingest":
        ngram_lines.write_typed_ngrams(typed(), args.out)
        return 0
    if args.command == "select":
        scores = read_stage_text(spark, args.scores, SCORES).select("decade", "w1", "w2", "npmi")
        selected = scoring.select_collocations(scoring.relative_scores(scores), args.min_npmi, args.rel_min_npmi)
    else:
        if args.format == "tables":
            rows = coll.clean_rows(spark, args.input)
        else:
            stop = stopwords.load_stopwords(stopwords.read_stopword_file(spark, args.stopwords, "any"))
            rows = filters.clean_bigrams(typed(), stop)
        rows = rows.withColumn("decade", period_of("year", args.period_years))
        selected = coll.collocations_of(rows, ["decade"], args.min_npmi, args.rel_min_npmi)
    write_ranked_lines(ranking.sort_collocations(selected), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
