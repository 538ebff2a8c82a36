"""Saved stage output as text lines ``decade w1 w2<TAB>values``.

Layouts by step: 1 pair counts ``c12 n``; 2 with left marginal ``c12 n c1``;
3 scores ``npmi``.  Readers accept Java-style doubles such as ``1.0E-4``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.operators.ranking import number_within

PAIR_COUNTS, LEFT_MARGINAL, SCORES = 1, 2, 3
STAGE_VALUES = {PAIR_COUNTS: ["c12", "n"], LEFT_MARGINAL: ["c12", "n", "c1"], SCORES: ["npmi"]}
# A decimal number with optional sign, fraction and exponent.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
STAGE_COLUMNS = ["decade", "w1", "w2", "c12", "n", "c1", "npmi"]


_NUMBER_GROUP = r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
# Whole-line patterns by step: the key is decade, w1, w2 split by single
# spaces (words hold no space or tab), then one tab and the step's values.
_KEY = r"\A([0-9]+) ([^ \t]+) ([^ \t]+)\t"
STAGE_LINE_PATTERNS = {
    PAIR_COUNTS: _KEY + r"([0-9]+) ([0-9]+)\z",
    LEFT_MARGINAL: _KEY + r"([0-9]+) ([0-9]+) ([0-9]+)\z",
    SCORES: _KEY + _NUMBER_GROUP + r"\z",
}


def parse_stage_lines(lines: DataFrame, step: int) -> DataFrame:
    """Parse ``value`` in the layout of ``step``.

    One trailing carriage return is removed.  Adds decade, w1, w2, c12, n, c1
    and npmi (null where the layout lacks them) and ``parsed``, false for
    lines that do not fit the layout; those are kept so callers can count them.
    """
    pattern = STAGE_LINE_PATTERNS[step]
    text = F.regexp_replace("value", r"\r\z", "")

    def group(i: int, as_type: str) -> Column:
        return F.regexp_extract(F.col("_text"), pattern, i).try_cast(as_type)

    counts_step = step in (PAIR_COUNTS, LEFT_MARGINAL)
    null_long, null_double = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    typed = lines.withColumn("_text", text).withColumns({
        "_match": F.col("_text").rlike(pattern),
        "decade": group(1, "int"),
        "w1": group(2, "string"),
        "w2": group(3, "string"),
        "c12": group(4, "bigint") if counts_step else null_long,
        "n": group(5, "bigint") if counts_step else null_long,
        "c1": group(6, "bigint") if step == LEFT_MARGINAL else null_long,
        "npmi": group(4, "double") if step == SCORES else null_double,
    })
    # Digits that do not fit 64 bits make the line unparsable.
    needed = ["decade"] + STAGE_VALUES[step]
    fits = F.col("_match")
    for name in needed:
        fits = fits & F.col(name).isNotNull()
    flagged = typed.withColumn("parsed", fits)
    ok = F.col("parsed")
    return (flagged.withColumns({c: F.when(ok, F.col(c)) for c in STAGE_COLUMNS})
            .drop("_text", "_match"))


def read_stage_text(spark: SparkSession, path: str, step: int) -> DataFrame:
    """Typed rows of a stage written as text; unparsable lines are skipped."""
    lines = spark.read.text(path)
    return parse_stage_lines(lines, step).where("parsed").select(*STAGE_COLUMNS)


def stage_line(step: int, npmi_text=None) -> Column:
    """The text line of a row in the layout of ``step``.

    ``npmi_text`` formats the score; by default Spark's double-to-string cast,
    which reads back to the same double.
    """
    key = F.concat_ws(" ", F.col("decade").cast("string"), "w1", "w2")
    if step == SCORES:
        score = npmi_text(F.col("npmi")) if npmi_text else F.col("npmi").cast("string")
        values = score
    else:
        values = F.concat_ws(" ", *(F.col(c).cast("string") for c in STAGE_VALUES[step]))
    return F.concat(key, F.lit("\t"), values)


def write_stage(df: DataFrame, path: str, step: int, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write rows as stage text lines; by default refuses an existing path."""
    cols = [stage_line(step).alias("value")] + [F.col(c) for c in partition_by or []]
    writer = df.select(*cols).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_ranked_lines(ranked: DataFrame, path: str, group=("decade",),
                       mode: str = "errorifexists", one_file_per_group: bool = False) -> None:
    """Write ranked collocations as ``decade w1 w2<TAB>npmi`` lines in rank order.

    By default the rows are range-partitioned on (group, rank): part files in
    name order hold each group contiguously in rank order, and a large group
    is written by several tasks.  ``one_file_per_group`` writes each group to
    a single file under ``<group>=<value>/`` instead, one task per group.
    """
    group = list(group)
    lines = ranked.select(*group, "rank", stage_line(SCORES).alias("value"))
    if one_file_per_group:
        (lines.repartition(*group).sortWithinPartitions(*group, "rank")
         .select("value", *group).write.mode(mode).partitionBy(*group).text(path))
    else:
        (lines.repartitionByRange(*group, "rank").sortWithinPartitions(*group, "rank")
         .select("value").write.mode(mode).text(path))


def read_ranked_lines(spark: SparkSession, path: str) -> DataFrame:
    """(decade, rank, w1, w2, npmi) of lines written by :func:`write_ranked_lines` without one file per group.

    A line's rank is its position within its decade, files taken by name.
    """
    place = ["_file", "_start", "_row"]
    lines = spark.read.text(path).select("value", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                                         F.monotonically_increasing_id().alias("_row"))
    rows = parse_stage_lines(lines, SCORES).where("parsed").select("decade", "w1", "w2", "npmi", *place)
    return number_within(rows, ["decade"], [F.col(c).asc() for c in place]).select("decade", "rank", "w1", "w2", "npmi")
