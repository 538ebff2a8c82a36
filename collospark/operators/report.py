"""Report text and per-stage output sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collospark.functions.text import java_double_string


def format_report(top: DataFrame, group: str = "decade") -> DataFrame:
    """One row per period: ``Decade: D`` then ``w1 w2 - NPMI: x`` per rank, no final newline.

    ``top`` holds (decade, rank, w1, w2, npmi) with a few ranks per period;
    x is written as Java's Double.toString writes it.
    """
    lines = top.select(group, "rank", F.concat_ws(
        "", "w1", F.lit(" "), "w2", F.lit(" - NPMI: "), java_double_string("npmi")).alias("line"))
    per_period = lines.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct("rank", "line"))).alias("_lines"))
    body = F.array_join(F.transform("_lines", lambda x: x["line"]), "\n")
    return per_period.select(
        group, F.concat(F.lit("Decade: "), F.col(group).cast("string"), F.lit("\n"), body)
        .alias("report"))


def write_report(report: DataFrame, path: str, mode: str = "errorifexists",
                 group: str = "decade") -> None:
    """Write the report as one text file: periods ascending, separated by a blank line.

    The report holds a few lines per period, so it is joined into a single row
    before writing.
    """
    whole = report.agg(F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct(group, "report"))),
                    lambda x: x["report"]), "\n\n").alias("value"))
    whole.write.mode(mode).text(path)


def stage_sizes(rows: DataFrame, lines: dict[str, Column]) -> DataFrame:
    """(stage, rows, bytes) of several stages' text lines, from one pass over ``rows``.

    ``lines`` gives each stage's line, null where a row isn't part of it;
    bytes are UTF-8, line ends excluded.
    """
    sizes = rows.agg(*[f(line).alias(f"{name}_{i}") for i, line in enumerate(lines.values())
                       for name, f in (("rows", F.count), ("bytes", lambda x: F.sum(F.octet_length(x))))])
    return sizes.select(F.inline(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.col(f"rows_{i}").alias("rows"), F.coalesce(F.col(f"bytes_{i}"), F.lit(0)).alias("bytes"))
        for i, stage in enumerate(lines)])))
