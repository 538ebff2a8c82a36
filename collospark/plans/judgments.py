"""Hand judgments of word pairs: vote cleaning, agreement and precision of the selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.functions.scores import dice, log_likelihood, significant, t_score
from collospark.functions.text import java_trim
from collospark.operators.ranking import number_within
from collospark.plans import collocations as coll
from collospark.sources.catalog import read_table

PAIR = ["decade", "w1", "w2"]

_VOTES_CTE = r"""
votes AS (
  SELECT judgment_id, judge, decade, w1, w2,
         lower(regexp_replace(verdict, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS v
  FROM pair_judgments
  WHERE lower(regexp_replace(verdict, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) IN ('good', 'bad'))"""

JUDGE_AGREEMENT_SQL = "WITH " + _VOTES_CTE + """
SELECT decade, w1, w2, count(*) AS votes, count(*) FILTER (WHERE v = 'good') AS good_votes,
       count(*) FILTER (WHERE v = 'bad') AS bad_votes,
       count(*) FILTER (WHERE v = 'good') = count(*) OR count(*) FILTER (WHERE v = 'bad') = count(*)
         AS unanimous
FROM votes GROUP BY ALL HAVING count(*) >= 2"""

JUDGED_PRECISION_SQL = ("WITH sel AS (" + coll.EXTRACT_COLLOCATIONS_SQL + ")," + _VOTES_CTE + """,
m AS (SELECT v, EXISTS (SELECT 1 FROM sel s WHERE s.decade = votes.decade AND s.w1 = votes.w1
                        AND s.w2 = votes.w2) AS selected FROM votes),
c AS (SELECT count(*) AS votes,
             count(*) FILTER (WHERE v = 'good' AND selected) AS tp,
             count(*) FILTER (WHERE v = 'bad' AND selected) AS fp,
             count(*) FILTER (WHERE v = 'good' AND NOT selected) AS fn,
             count(*) FILTER (WHERE v = 'bad' AND NOT selected) AS tn FROM m)
SELECT votes, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c""")

# Every good vote against every bad one; values that differ by rounding only are equal.
MEASURE_COMPARISON_SQL = (coll._scoring_ctes() + "," + _VOTES_CTE + """,
m AS (
  SELECT decade, w1, w2, c12::DOUBLE AS count, pmi, npmi, 2 * c12 / (c1 + c2) AS dice,
         (c12 - c1::DOUBLE * c2 / n) / sqrt(c12) AS t_score,
         2 * (c12 * ln(c12 * n::DOUBLE / (c1::DOUBLE * c2))
              + CASE WHEN c1 > c12 THEN (c1 - c12) * ln((c1 - c12) * n::DOUBLE / (c1::DOUBLE * (n - c2))) ELSE 0 END
              + CASE WHEN c2 > c12 THEN (c2 - c12) * ln((c2 - c12) * n::DOUBLE / ((n - c1)::DOUBLE * c2)) ELSE 0 END
              + CASE WHEN n - c1 - c2 + c12 > 0
                     THEN (n - c1 - c2 + c12) * ln((n - c1 - c2 + c12) * n::DOUBLE / ((n - c1)::DOUBLE * (n - c2))) ELSE 0 END) AS log_likelihood
  FROM scored),
j AS (
  SELECT v, unnest(['count', 'pmi', 'npmi', 'dice', 't_score', 'log_likelihood']) AS measure,
         coalesce(unnest([count, pmi, npmi, dice, t_score, log_likelihood]), '-inf'::DOUBLE) AS x
  FROM votes LEFT JOIN m USING (decade, w1, w2)),
p AS (
  SELECT g.measure, avg(CASE WHEN g.x = b.x OR (isfinite(b.x) AND abs(g.x - b.x) <= 1e-11 * abs(b.x)) THEN 0.5 WHEN g.x > b.x THEN 1 ELSE 0 END) AS auc
  FROM j g JOIN j b ON g.measure = b.measure AND g.v = 'good' AND b.v = 'bad' GROUP BY g.measure)
SELECT t.measure, (SELECT count(*) FROM votes WHERE v = 'good') AS good, (SELECT count(*) FROM votes WHERE v = 'bad') AS bad, p.auc
FROM (SELECT unnest(['count', 'pmi', 'npmi', 'dice', 't_score', 'log_likelihood']) AS measure) t LEFT JOIN p USING (measure)""")


def usable_votes(judgments: DataFrame) -> DataFrame:
    """Judgments whose verdict, trimmed and lower-cased, is 'good' or 'bad', with ``good``."""
    verdict = F.lower(java_trim("verdict"))
    return (judgments.withColumn("_v", verdict).where(F.col("_v").isin("good", "bad"))
            .withColumn("good", F.col("_v") == "good").drop("_v"))


def agreement(votes: DataFrame) -> DataFrame:
    good = F.count(F.when(F.col("good"), 1))
    bad = F.count(F.when(~F.col("good"), 1))
    return (votes.groupBy(*PAIR)
            .agg(F.count("*").alias("votes"), good.alias("good_votes"), bad.alias("bad_votes"))
            .where(F.col("votes") >= 2)
            .withColumn("unanimous", (F.col("good_votes") == F.col("votes"))
                        | (F.col("bad_votes") == F.col("votes"))))


def precision_recall(votes: DataFrame, selected: DataFrame) -> DataFrame:
    """One row: votes, tp, fp, fn, tn, precision and recall of ``selected`` against votes.

    The selection is first cut down to the voted pairs with a semi-join on the
    (size-checked, broadcast) vote keys, so only matching pairs meet the votes.
    """
    keys = votes.select(*PAIR).distinct()
    hits = selected.select(*PAIR).join(keys, PAIR, "left_semi").distinct()
    flagged = votes.join(hits.withColumn("_sel", F.lit(True)), PAIR, "left")
    sel = F.col("_sel").isNotNull()
    good = F.col("good")
    c = flagged.agg(
        F.count("*").alias("votes"),
        F.count(F.when(good & sel, 1)).alias("tp"),
        F.count(F.when(~good & sel, 1)).alias("fp"),
        F.count(F.when(good & ~sel, 1)).alias("fn"),
        F.count(F.when(~good & ~sel, 1)).alias("tn"))
    return c.select("votes", "tp", "fp", "fn", "tn",
                    F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
                    .alias("precision"),
                    F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
                    .alias("recall"))


def association_measures() -> dict:
    """The measures to compare, as expressions over scored pairs."""
    return {
        "count": F.col("c12").cast("double"),
        "pmi": F.col("pmi"),
        "npmi": F.col("npmi"),
        "dice": dice("c12", "c1", "c2"),
        "t_score": t_score("c12", "c1", "c2", "n"),
        "log_likelihood": log_likelihood("c12", "c1", "c2", "n"),
    }


def compare_measures(votes: DataFrame, scored: DataFrame, measures: dict | None = None) -> DataFrame:
    """(measure, good, bad, auc): how well each measure tells good votes from bad ones.

    ``auc`` is the share of all combinations of a good with a bad vote in
    which the good one's pair has the higher value, equal values counting
    half; null without combinations.  It follows from the votes' ranks, equal
    values sharing their mean rank, so no combinations are made.  Pairs that
    ``scored`` lacks rank below all others.
    """
    measures = measures or association_measures()
    values = scored.join(votes.select(*PAIR).distinct(), PAIR, "left_semi").select(
        *PAIR, F.array(*[F.struct(F.lit(name).alias("measure"), significant(value).alias("value"))
                         for name, value in measures.items()]).alias("_values"))
    missing = F.array(*[F.struct(F.lit(name).alias("measure"), F.lit(float("-inf")).alias("value")) for name in measures])
    rows = votes.join(values, PAIR, "left").select("good", F.inline(F.coalesce("_values", missing)))
    ranked = number_within(rows, ["measure"], [F.col("value").asc()])
    ties = ranked.groupBy("measure", "value").agg(F.avg("rank").alias("rank"), F.count(F.when(F.col("good"), 1)).alias("good"), F.count("*").alias("votes"))
    sums = ties.groupBy("measure").agg(F.sum(F.col("rank") * F.col("good")).alias("_ranks"), F.sum("good").alias("good"),
                                       (F.sum("votes") - F.sum("good")).alias("bad"))
    every = votes.sparkSession.createDataFrame([(name,) for name in measures], "measure string")
    wins = F.col("_ranks") - F.col("good") * (F.col("good") + 1) / 2
    return every.join(sums, "measure", "left").select(
        "measure", F.coalesce("good", F.lit(0)).cast("bigint").alias("good"), F.coalesce("bad", F.lit(0)).cast("bigint").alias("bad"),
        F.try_divide(wins, F.col("good").cast("double") * F.col("bad")).alias("auc"))


def judge_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Pairs with two or more usable votes, the vote split and whether all agree."""
    return agreement(usable_votes(read_table(spark, base, "pair_judgments")))


def judged_precision(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of the selected collocations against hand votes."""
    votes = usable_votes(read_table(spark, base, "pair_judgments"))
    return precision_recall(votes, coll.extract_collocations(spark, base))


def measure_comparison(spark: SparkSession, base: str) -> DataFrame:
    """How well six association measures tell the pairs judged good from those judged bad."""
    votes = usable_votes(read_table(spark, base, "pair_judgments"))
    return compare_measures(votes, coll.scored_pairs(spark, base))
