"""The record parser against a literal implementation of the splitting rules, on random lines."""

from __future__ import annotations

import random
import re

from collospark.sources.ngram_lines import ingest_ngram_lines, rejected_lines

DIGITS = re.compile(r"[0-9]+\Z")


def _split_dropping_trailing_empties(text: str, sep: str) -> list[str]:
    parts = text.split(sep)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


def parse_by_rules(value: str):
    """(typed tuple) for a well-formed line, else the first failing reason."""
    fields = _split_dropping_trailing_empties(value, "\t")
    if len(fields) < 3:
        return "too few fields"
    tokens = _split_dropping_trailing_empties(fields[0], " ")
    if len(tokens) != 2:
        return "not two words"
    if not DIGITS.match(fields[1]) or int(fields[1]) > 2**31 - 1:
        return "bad year"
    if not DIGITS.match(fields[2]) or int(fields[2]) > 2**63 - 1:
        return "bad count"

    def extra(i):
        return int(fields[i]) if len(fields) > i and DIGITS.match(fields[i]) and int(fields[i]) < 2**63 else None
    return (tokens[0], tokens[1], int(fields[1]), int(fields[2]), extra(3), extra(4))


def test_random_lines_follow_the_rules(spark):
    rng = random.Random(11)
    alphabet = ["a", "b", "Z", " ", " ", "\t", "\t", "\t", "1", "9", "0", "\r", "x", "-"]
    # Made-up, mostly malformed lines for the test, plus well-formed templates with noise.
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 14))) for _ in range(3000)]
    for _ in range(1000):
        w1, w2 = rng.choice(["", "a", "ab"]), rng.choice(["b", "cd", ""])
        tail = rng.choice(["", "\t", "\t7", "\t7\t8", "\t\t8", "\t7\r", " ", "\t7\t8\t9\t"])
        lines.append(f"{w1}{rng.choice([' ', '  '])}{w2}{rng.choice(['', ' ', '  '])}\t"
                     f"{rng.choice(['1999', '19x9', '', '99999999999'])}\t{rng.choice(['5', '', 'many', '3000000000'])}{tail}")
    df = spark.createDataFrame(list(enumerate(lines)), "record_id bigint, value string")
    typed = {r.record_id: (r.w1, r.w2, r.year, r.match_count, r.page_count, r.volume_count)
             for r in ingest_ngram_lines(df).collect()}
    reasons = {r.record_id: r.reason for r in rejected_lines(df).collect()}
    assert not typed.keys() & reasons.keys()
    for i, line in enumerate(lines):
        expected = parse_by_rules(line)
        got = typed.get(i, reasons.get(i))
        assert got == expected, (repr(line), got, expected)
