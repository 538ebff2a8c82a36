"""Restarting stopped runs from their saved stage lines, and launch-argument checks.

A stopped run kept the text output of its last finished step.  These jobs
parse those lines back into typed rows and finish the remaining steps with the
run's own launch thresholds, so nothing is recounted from the raw records.
Every sum is per (run_id, decade).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.functions.scores import npmi as npmi_of
from collospark.functions.scores import relative_npmi
from collospark.functions.text import java_trim
from collospark.operators import ranking, scoring
from collospark.sources.catalog import read_table
from collospark.sources.stages import (
    DECIMAL_NUMBER,
    SCORES,
    STAGE_VALUES,
    parse_stage_lines,
    stage_line,
)

RUN_DECADE = ["run_id", "decade"]
STAGE_STEPS = tuple(STAGE_VALUES)
MISSING_ARGUMENT = "missing argument"
NOT_A_NUMBER = "not a number"
# Thresholds of a second, stricter selection from saved scores.
NEW_MIN_NPMI = 0.7
NEW_REL_MIN_NPMI = 0.01

VALIDATE_LAUNCH_ARGS_SQL = r"""
WITH a AS (
  SELECT run_id, len(args) AS na,
         regexp_replace(args[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS m,
         regexp_replace(args[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r
  FROM stage_runs),
v AS (
  SELECT run_id, m, r,
         CASE WHEN na < 3 THEN 'missing argument'
              WHEN NOT coalesce(regexp_full_match(m, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                OR NOT coalesce(regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                THEN 'not a number' END AS reason
  FROM a)
SELECT run_id,
       CASE WHEN reason IS NULL THEN CAST(m AS DOUBLE) END AS min_npmi,
       CASE WHEN reason IS NULL THEN CAST(r AS DOUBLE) END AS rel_min_npmi,
       reason IS NULL AS valid, reason
FROM v"""

_PARSE_STAGE_CTE = r"""
sl AS (
  SELECT l.run_id, l.line_no, r.last_step AS step,
         string_split(regexp_replace(l.value, '\r$', ''), chr(9)) AS parts
  FROM stage_lines l JOIN stage_runs r USING (run_id)),
sk AS (
  SELECT *, string_split(parts[1], ' ') AS k, string_split(parts[2], ' ') AS v FROM sl),
sp AS (
  SELECT run_id, line_no, step, CAST(k[1] AS INTEGER) AS decade, k[2] AS w1, k[3] AS w2,
         CASE WHEN step IN (1, 2) THEN CAST(v[1] AS BIGINT) END AS c12,
         CASE WHEN step IN (1, 2) THEN CAST(v[2] AS BIGINT) END AS n,
         CASE WHEN step = 2 THEN CAST(v[3] AS BIGINT) END AS c1,
         CASE WHEN step = 3 THEN CAST(v[1] AS DOUBLE) END AS npmi
  FROM sk
  WHERE len(parts) = 2 AND len(k) = 3 AND regexp_full_match(k[1], '[0-9]+')
    AND length(k[2]) > 0 AND length(k[3]) > 0
    AND CASE WHEN step = 1 THEN len(v) = 2 AND regexp_full_match(v[1], '[0-9]+')
                                 AND regexp_full_match(v[2], '[0-9]+')
             WHEN step = 2 THEN len(v) = 3 AND regexp_full_match(v[1], '[0-9]+')
                                 AND regexp_full_match(v[2], '[0-9]+')
                                 AND regexp_full_match(v[3], '[0-9]+')
             WHEN step = 3 THEN len(v) = 1
                                 AND regexp_full_match(v[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             ELSE false END)"""

READ_STAGE_LINES_SQL = ("WITH " + _PARSE_STAGE_CTE
                        + "\nSELECT run_id, line_no, decade, w1, w2, c12, n, c1, npmi FROM sp")

LEFT_MARGINAL_STAGE_SQL = ("WITH " + _PARSE_STAGE_CTE + """
SELECT run_id, decade, w1, w2, c12, n,
       CAST(sum(c12) OVER (PARTITION BY run_id, decade, w1) AS BIGINT) AS c1
FROM sp WHERE step = 1""")

_SCORE_LINES = """
sc AS (
  SELECT *, CAST(sum(c12) OVER (PARTITION BY run_id, decade, w2) AS BIGINT) AS c2 FROM base),
scored AS (
  SELECT *, (ln(c12) + ln(n) - ln(c1) - ln(c2)) / -ln(c12 / n) AS npmi_s FROM sc
  WHERE c12 >= 2 AND NOT (c12 = c1 AND c12 = c2) AND c12 <> n
    AND CAST(c12 AS HUGEINT) * n <> CAST(c1 AS HUGEINT) * c2
    AND c12 > 0 AND n > 0 AND c1 > 0 AND c2 > 0)"""

SCORE_STAGE_SQL = ("WITH " + _PARSE_STAGE_CTE + """,
base AS (SELECT run_id, decade, w1, w2, c12, n, c1 FROM sp WHERE step = 2),""" + _SCORE_LINES + """
SELECT run_id, decade, w1, w2, npmi_s AS npmi FROM scored""")

_VALID_ARGS = "va AS (" + VALIDATE_LAUNCH_ARGS_SQL + ")"

_SELECT_LINES = """
tot AS (SELECT run_id, decade, sum(npmi) AS s FROM sel_in GROUP BY ALL),
sel AS (
  SELECT i.run_id, i.decade, i.w1, i.w2, i.npmi FROM sel_in i
  JOIN tot USING (run_id, decade) JOIN va USING (run_id)
  WHERE i.npmi >= va.min_npmi OR
        (CASE WHEN tot.s <> 0 THEN i.npmi / tot.s WHEN i.npmi > 0 THEN 'inf'::DOUBLE
              WHEN i.npmi < 0 THEN '-inf'::DOUBLE END) >= va.rel_min_npmi)"""

_RANKED = """
SELECT run_id, decade, CAST(row_number() OVER (PARTITION BY run_id, decade
         ORDER BY round(npmi, 9) DESC, w1, w2, npmi DESC) AS INTEGER) AS rank, w1, w2, npmi
FROM sel"""

SELECT_STAGE_SQL = ("WITH " + _PARSE_STAGE_CTE + "," + _VALID_ARGS + """,
sel_in AS (SELECT sp.run_id, decade, w1, w2, npmi FROM sp JOIN va USING (run_id)
           WHERE step = 3 AND va.valid),""" + _SELECT_LINES + "\nSELECT * FROM sel")

RESTART_FROM_SCORES_SQL = ("WITH " + _PARSE_STAGE_CTE + "," + _VALID_ARGS + """,
sel_in AS (SELECT sp.run_id, decade, w1, w2, npmi FROM sp JOIN va USING (run_id)
           WHERE step = 3 AND va.valid),""" + _SELECT_LINES + _RANKED)

RESTART_FROM_COUNTS_SQL = ("WITH " + _PARSE_STAGE_CTE + "," + _VALID_ARGS + """,
base AS (
  SELECT sp.run_id, decade, w1, w2, c12, n,
         CASE WHEN step = 2 THEN c1
              ELSE CAST(sum(c12) OVER (PARTITION BY sp.run_id, decade, w1) AS BIGINT) END AS c1
  FROM sp JOIN va USING (run_id) WHERE step IN (1, 2) AND va.valid),""" + _SCORE_LINES + """,
sel_in AS (SELECT run_id, decade, w1, w2, npmi_s AS npmi FROM scored),""" + _SELECT_LINES + _RANKED)

RESELECT_SAVED_SCORES_SQL = ("WITH " + _PARSE_STAGE_CTE + "," + _VALID_ARGS + """,
l AS (SELECT run_id, decade, w1, w2, npmi, sum(npmi) OVER (PARTITION BY run_id, decade) AS s FROM sp WHERE step = 3),
r AS (SELECT *, CASE WHEN s <> 0 THEN npmi / s WHEN npmi > 0 THEN 'inf'::DOUBLE WHEN npmi < 0 THEN '-inf'::DOUBLE END AS rel FROM l)
SELECT run_id, decade, CAST(row_number() OVER (PARTITION BY run_id, decade ORDER BY round(npmi, 9) DESC, w1, w2, npmi DESC) AS INTEGER) AS rank,
       w1, w2, npmi, CASE WHEN valid THEN npmi >= min_npmi OR coalesce(rel >= rel_min_npmi, false) END AS selected_before
FROM r JOIN va USING (run_id) WHERE npmi >= 0.7 OR rel >= 0.01""")


# ---------------------------------------------------------------- DataFrame level

def launch_thresholds(runs: DataFrame) -> DataFrame:
    """(run_id, min_npmi, rel_min_npmi, valid, reason) from each run's launch arguments.

    The first argument is unused; the second and third, trimmed, must be
    decimal numbers (optional sign, fraction and exponent).  ``NaN``, ``0,5``
    or words are rejected.
    """
    m = java_trim(F.get("args", 1))
    r = java_trim(F.get("args", 2))

    def number(c):
        return F.coalesce(c.rlike(DECIMAL_NUMBER), F.lit(False))

    reason = (F.when(F.coalesce(F.size("args"), F.lit(0)) < 3, F.lit(MISSING_ARGUMENT))
               .when(~number(m) | ~number(r), F.lit(NOT_A_NUMBER)))
    return (runs.select("run_id", m.alias("_m"), r.alias("_r"), reason.alias("reason"))
            .select("run_id",
                    F.when(F.col("reason").isNull(), F.col("_m").try_cast("double")).alias("min_npmi"),
                    F.when(F.col("reason").isNull(), F.col("_r").try_cast("double"))
                    .alias("rel_min_npmi"),
                    F.col("reason").isNull().alias("valid"), "reason"))


def parsed_stage_lines(spark: SparkSession, base: str, steps=STAGE_STEPS) -> DataFrame:
    """Saved lines of known runs whose last step is in ``steps``, parsed by that
    step's layout, with a ``parsed`` flag.  Each layout is parsed on its own so
    every row is matched against one pattern only.
    """
    runs = read_table(spark, base, "stage_runs").select("run_id", "last_step")
    lines = read_table(spark, base, "stage_lines").join(runs, "run_id")
    parts = [parse_stage_lines(lines.where(F.col("last_step") == step), step) for step in steps]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _run_lines(spark: SparkSession, base: str, steps) -> DataFrame:
    return parsed_stage_lines(spark, base, steps).where("parsed")


def _valid_runs(spark: SparkSession, base: str) -> DataFrame:
    args = launch_thresholds(read_table(spark, base, "stage_runs"))
    return args.where("valid").select("run_id", "min_npmi", "rel_min_npmi")


def _with_marginal(lines: DataFrame, word: str, name: str) -> DataFrame:
    sums = lines.groupBy("run_id", "decade", word).agg(F.sum("c12").alias(name))
    return lines.join(sums, ["run_id", "decade", word])


def _score_lines(lines: DataFrame) -> DataFrame:
    """Prune and score lines carrying c12, n, c1 and c2 as written."""
    positive = (F.col("c12") > 0) & (F.col("n") > 0) & (F.col("c1") > 0) & (F.col("c2") > 0)
    kept = scoring.keep_scorable(lines.where(positive))
    return kept.withColumn("npmi", npmi_of("c12", "c1", "c2", "n"))


def _with_run_totals(scored: DataFrame) -> DataFrame:
    """Lines with _s, the score sum of their run and decade."""
    totals = scored.groupBy(*RUN_DECADE).agg(F.sum("npmi").alias("_s"))
    return scored.join(F.broadcast(totals), RUN_DECADE)                      # one row per run and decade


def _passes(min_npmi: Column, rel_min_npmi: Column) -> Column:
    rel = relative_npmi("npmi", "_s")
    return (F.col("npmi") >= min_npmi) | (~F.isnan(rel) & (rel >= rel_min_npmi))


def _select_lines(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Lines passing their run's absolute-or-relative test; s sums per (run, decade)."""
    return (_with_run_totals(scored).join(F.broadcast(thresholds), "run_id")         # one row per run
            .where(_passes(F.col("min_npmi"), F.col("rel_min_npmi")))
            .select("run_id", "decade", "w1", "w2", "npmi"))


def _rank_lines(selected: DataFrame) -> DataFrame:
    order = ranking.score_order() + [F.col("npmi").desc()]
    return (ranking.number_within(selected, RUN_DECADE, order)
            .select("run_id", "decade", "rank", "w1", "w2", "npmi"))


# ---------------------------------------------------------------- jobs

def validate_launch_args(spark: SparkSession, base: str) -> DataFrame:
    """Each run's launch arguments as two thresholds or a rejection reason."""
    return launch_thresholds(read_table(spark, base, "stage_runs"))


def read_stage_lines(spark: SparkSession, base: str) -> DataFrame:
    """Saved lines of stopped runs parsed back into typed rows."""
    return (parsed_stage_lines(spark, base).where("parsed")
            .select("run_id", "line_no", "decade", "w1", "w2", "c12", "n", "c1", "npmi"))


def skipped_stage_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per known run: lines read and lines skipped as unparsable."""
    return (parsed_stage_lines(spark, base).groupBy("run_id")
            .agg(F.count("*").alias("lines"), F.count(F.when(~F.col("parsed"), 1)).alias("skipped")))


def left_marginal_stage(spark: SparkSession, base: str) -> DataFrame:
    """Step 2 alone: saved pair counts with each pair's first-word marginal c1."""
    lines = _run_lines(spark, base, [1]).select("run_id", "decade", "w1", "w2", "c12", "n")
    return (_with_marginal(lines, "w1", "c1")
            .select("run_id", "decade", "w1", "w2", "c12", "n", "c1"))


def score_stage(spark: SparkSession, base: str) -> DataFrame:
    """Step 3 alone: right marginal, pruning and NPMI from saved step-2 lines."""
    lines = _run_lines(spark, base, [2]).select("run_id", "decade", "w1", "w2", "c12", "n", "c1")
    return (_score_lines(_with_marginal(lines, "w2", "c2"))
            .select("run_id", "decade", "w1", "w2", "npmi"))


def select_stage(spark: SparkSession, base: str) -> DataFrame:
    """Step 4 alone: saved scores selected with their run's launch thresholds."""
    lines = _run_lines(spark, base, [3]).select("run_id", "decade", "w1", "w2", "npmi")
    valid = _valid_runs(spark, base)
    return _select_lines(lines.join(valid.select("run_id"), "run_id", "left_semi"), valid)


def restart_from_scores(spark: SparkSession, base: str) -> DataFrame:
    """Steps 4 and 5 for runs whose scores were saved: select, then rank per decade."""
    return _rank_lines(select_stage(spark, base))


def reselect_saved_scores(spark: SparkSession, base: str, min_npmi: float = NEW_MIN_NPMI,
                          rel_min_npmi: float = NEW_REL_MIN_NPMI) -> DataFrame:
    """Step 4 again for every run with saved scores, with new thresholds instead of the run's own.

    ``selected_before`` tells whether the run's own thresholds select the line
    too; null where its launch arguments are invalid.
    """
    lines = _with_run_totals(_run_lines(spark, base, [3]).select("run_id", "decade", "w1", "w2", "npmi"))
    before = _passes(F.col("min_npmi"), F.col("rel_min_npmi"))
    kept = (lines.where(_passes(F.lit(min_npmi), F.lit(rel_min_npmi)))
            .join(F.broadcast(_valid_runs(spark, base)), "run_id", "left")           # one row per run
            .withColumn("selected_before", F.when(F.col("min_npmi").isNotNull(), before)))
    return (ranking.number_within(kept, RUN_DECADE, ranking.score_order() + [F.col("npmi").desc()])
            .select("run_id", "decade", "rank", "w1", "w2", "npmi", "selected_before"))


def restart_from_counts(spark: SparkSession, base: str) -> DataFrame:
    """Steps 2-5 for runs whose counts were saved, with each run's thresholds."""
    valid = _valid_runs(spark, base)
    lines = (_run_lines(spark, base, [1, 2])
             .join(valid.select("run_id"), "run_id", "left_semi"))
    left = lines.groupBy("run_id", "decade", "w1").agg(F.sum("c12").alias("_c1"))
    with_c1 = (lines.join(left, ["run_id", "decade", "w1"])
               .withColumn("c1", F.when(F.col("last_step") == 2, F.col("c1"))
                           .otherwise(F.col("_c1")))
               .select("run_id", "decade", "w1", "w2", "c12", "n", "c1"))
    scored = _score_lines(_with_marginal(with_c1, "w2", "c2"))
    return _rank_lines(_select_lines(scored.select("run_id", "decade", "w1", "w2", "npmi"), valid))


def unresumable_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs that cannot resume, with the reason: bad arguments or no parsable lines."""
    runs = read_table(spark, base, "stage_runs")
    args = launch_thresholds(runs).select("run_id", "reason")
    parsed = (parsed_stage_lines(spark, base).groupBy("run_id")
              .agg(F.count(F.when(F.col("parsed"), 1)).alias("_ok")))
    joined = runs.select("run_id").join(args, "run_id").join(parsed, "run_id", "left")
    why = F.coalesce(F.col("reason"),
                     F.when(F.coalesce(F.col("_ok"), F.lit(0)) == 0, F.lit("no parsable lines")))
    return joined.select("run_id", why.alias("reason")).where(F.col("reason").isNotNull())


def write_run_outputs(ranked: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each run's ranked lines ``decade w1 w2<TAB>npmi`` under ``<path>/run_id=<id>/``.

    Range partitioning on (run_id, decade, rank) keeps each run's files in
    rank order; the saved stage lines are only read, never changed.
    """
    keys = ["run_id", "decade", "rank"]
    (ranked.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .select(stage_line(SCORES).alias("value"), "run_id")
     .write.mode(mode).partitionBy("run_id").text(path))
