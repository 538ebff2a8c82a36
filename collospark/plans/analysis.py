"""Analyses of a collocation run: per-decade summaries, threshold choice, changes
between decades, pair relations, data-quality checks and report output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.functions.text import decade_of, java_double_string
from collospark.operators import breaks, scoring, trends
from collospark.operators import report as report_ops
from collospark.operators.counts import SCALE, pair_counts, pair_counts_by_scale, pair_statistics as stats_op
from collospark.plans import collocations as coll
from collospark.plans.ingest import typed_ngrams
from collospark.session import cut_lineage
from collospark.sources.stages import LEFT_MARGINAL, PAIR_COUNTS, SCORES, stage_line

INT32_MAX = 2147483647
LONG_WORD = 40
PARTNERS = 3
# Grid of (min_npmi, rel_min_npmi) thresholds the sweep evaluates.
SWEEP_MIN_NPMI = (0.3, 0.5, 0.7, 0.9)
SWEEP_REL_MIN_NPMI = (0.0001, 0.001, 0.01)

_S = coll._scoring_ctes()
_SELECTED = _S + """,
sel AS (SELECT decade, w1, w2, npmi FROM rel
        WHERE npmi >= 0.5 OR (NOT isnan(rel_npmi) AND rel_npmi >= 0.001))"""

DECADE_SUMMARY_SQL = _SELECTED + """,
k AS (SELECT decade, count(*) AS kept_rows, CAST(sum(occurrences) AS BIGINT) AS n
      FROM clean GROUP BY decade),
p AS (SELECT decade, count(*) AS pairs FROM stats GROUP BY decade),
s AS (SELECT decade, count(*) AS scored, sum(npmi) AS sum_npmi FROM scored GROUP BY decade),
c AS (SELECT decade, count(*) AS selected FROM sel GROUP BY decade)
SELECT k.decade, k.kept_rows, k.n, coalesce(p.pairs, 0) AS pairs, coalesce(s.scored, 0) AS scored,
       coalesce(c.selected, 0) AS selected, s.sum_npmi
FROM k LEFT JOIN p USING (decade) LEFT JOIN s USING (decade) LEFT JOIN c USING (decade)"""

DECADE_COVERAGE_SQL = coll._clean_ctes() + """,
b AS (SELECT min(decade) AS lo, max(decade) AS hi FROM clean),
d AS (SELECT CAST(unnest(range(lo, hi + 1, 10)) AS INTEGER) AS decade FROM b),
w AS (SELECT CAST(year - (year % 10) AS INTEGER) AS decade, count(*) AS c FROM typed GROUP BY 1)
SELECT d.decade, coalesce(w.c, 0) AS well_formed_rows FROM d LEFT JOIN w USING (decade)
WHERE d.decade NOT IN (SELECT decade FROM clean)"""

THRESHOLD_SWEEP_SQL = _S + """,
g AS (SELECT m AS min_npmi, r AS rel_min_npmi FROM unnest([0.3, 0.5, 0.7, 0.9]) t1(m),
      unnest([0.0001, 0.001, 0.01]) t2(r))
SELECT g.min_npmi::DOUBLE AS min_npmi, g.rel_min_npmi::DOUBLE AS rel_min_npmi, rel.decade,
       count(*) FILTER (WHERE rel.npmi >= g.min_npmi
                        OR (NOT isnan(rel.rel_npmi) AND rel.rel_npmi >= g.rel_min_npmi)) AS selected
FROM g, rel GROUP BY ALL"""

COLLOCATION_TRAJECTORY_SQL = _SELECTED + """
SELECT w1, w2, min(decade) AS first_decade, max(decade) AS last_decade,
       CAST(count(*) AS INTEGER) AS decades, max(npmi) AS max_npmi,
       arg_min(decade, (-npmi, decade)) AS best_decade
FROM sel GROUP BY w1, w2"""

EMERGING_COLLOCATIONS_SQL = _SELECTED + """
SELECT s.decade, s.w1, s.w2, s.npmi, p.npmi AS prev_npmi
FROM sel s LEFT JOIN scored p ON p.decade = s.decade - 10 AND p.w1 = s.w1 AND p.w2 = s.w2
WHERE s.decade - 10 IN (SELECT decade FROM clean)
  AND NOT EXISTS (SELECT 1 FROM sel q WHERE q.decade = s.decade - 10 AND q.w1 = s.w1 AND q.w2 = s.w2)"""

VANISHING_COLLOCATIONS_SQL = _SELECTED + """
SELECT CAST(s.decade + 10 AS INTEGER) AS decade, s.w1, s.w2, s.npmi AS prev_npmi, c.npmi
FROM sel s LEFT JOIN scored c ON c.decade = s.decade + 10 AND c.w1 = s.w1 AND c.w2 = s.w2
WHERE s.decade + 10 IN (SELECT decade FROM clean)
  AND NOT EXISTS (SELECT 1 FROM sel q WHERE q.decade = s.decade + 10 AND q.w1 = s.w1 AND q.w2 = s.w2)"""

WORD_PARTNERS_SQL = _SELECTED + """,
r AS (SELECT decade, w1, CAST(row_number() OVER (PARTITION BY decade, w1
        ORDER BY round(npmi, 9) DESC, w2) AS INTEGER) AS rank, w2, npmi FROM sel)
SELECT * FROM r WHERE rank <= 3"""

REVERSED_PAIRS_SQL = _S + """
SELECT a.decade, a.w1 AS a, a.w2 AS b, a.npmi AS npmi_ab, b.npmi AS npmi_ba
FROM scored a JOIN scored b ON a.decade = b.decade AND a.w1 = b.w2 AND a.w2 = b.w1
WHERE a.w1 < a.w2"""

SELF_PAIRS_SQL = _S + "\nSELECT decade, w1 AS word, c12, npmi FROM scored WHERE w1 = w2"

CASE_VARIANT_PAIRS_SQL = _S + """,
l AS (SELECT *, lower(w1) AS lw1, lower(w2) AS lw2 FROM scored)
SELECT decade, lw1, lw2, CAST(count(*) AS INTEGER) AS variants, CAST(sum(c12) AS BIGINT) AS total_c12,
       arg_min(w1, (-npmi, w1, w2)) AS best_w1, arg_min(w2, (-npmi, w1, w2)) AS best_w2
FROM l GROUP BY decade, lw1, lw2 HAVING count(*) >= 2"""

EXCLUSIVE_PAIRS_SQL = _S + """
SELECT decade, w1, w2, c12, n FROM stats WHERE c12 = c1 AND c12 = c2 AND c12 >= 2"""

OVERFLOW_COUNTS_SQL = _S + """
SELECT decade, w1, w2, c12, c1, c2, n FROM stats
WHERE greatest(c12, c1, c2, n) > 2147483647"""

MERGED_TOKEN_WORDS_SQL = coll._clean_ctes() + """,
w AS (SELECT rid, unnest(list_distinct([w1, w2])) AS word, occurrences, year
      FROM (SELECT *, row_number() OVER () AS rid FROM clean))
SELECT word, CAST(length(word) AS INTEGER) AS length, count(*) AS rows,
       CAST(sum(occurrences) AS BIGINT) AS occurrences, min(year) AS first_year, max(year) AS last_year
FROM w WHERE length(word) > 40 GROUP BY word"""

VOCABULARY_GROWTH_SQL = coll._clean_ctes() + """,
w AS (SELECT DISTINCT decade, unnest([w1, w2]) AS word FROM clean),
f AS (SELECT word, min(decade) AS first FROM w GROUP BY word)
SELECT w.decade, count(*) AS words, count(*) FILTER (WHERE f.first = w.decade) AS new_words
FROM w JOIN f USING (word) GROUP BY w.decade"""

WORD_COMPANY_DRIFT_SQL = _S + """,
d AS (SELECT decade, w1 AS word, 'after' AS side, w2 AS partner, c12 FROM stats
      UNION ALL SELECT decade, w2, 'before', w1, c12 FROM stats),
t AS (SELECT decade, word, CAST(sum(c12) AS BIGINT) AS total FROM d GROUP BY ALL HAVING sum(c12) > 0),
o AS (SELECT a.decade, a.word, sum(least(a.c12 / ta.total, b.c12 / tb.total)) AS overlap
      FROM d a JOIN d b ON b.decade = a.decade - 10 AND b.word = a.word AND b.side = a.side AND b.partner = a.partner
      JOIN t ta ON ta.decade = a.decade AND ta.word = a.word JOIN t tb ON tb.decade = b.decade AND tb.word = b.word
      GROUP BY ALL)
SELECT t.decade, t.word, t.total AS occurrences, p.total AS prev_occurrences, coalesce(o.overlap, 0) AS overlap
FROM t JOIN t p ON p.decade = t.decade - 10 AND p.word = t.word LEFT JOIN o ON o.decade = t.decade AND o.word = t.word"""

_SCALES = ",".join(f"""
{name} AS ({sql})""" for name, sql in (("by_year", coll.COLLOCATIONS_BY_YEAR_SQL), ("by_decade", coll.EXTRACT_COLLOCATIONS_SQL),
                                       ("by_century", coll.COLLOCATIONS_BY_CENTURY_SQL)))
COLLOCATION_TIME_SCALES_SQL = coll._clean_ctes() + "," + _SCALES + """,
c AS (SELECT CAST(year - year % 100 AS INTEGER) AS century, decade, year, w1, w2, occurrences FROM clean),
u AS (SELECT century, w1, w2, CAST(sum(occurrences) AS BIGINT) AS occurrences, CAST(count(DISTINCT decade) AS INTEGER) AS decades_used,
             CAST(count(DISTINCT year) AS INTEGER) AS years_used FROM c GROUP BY ALL),
y AS (SELECT CAST(year - year % 100 AS INTEGER) AS century, w1, w2, CAST(count(*) AS INTEGER) AS k FROM by_year GROUP BY ALL),
d AS (SELECT CAST(decade - decade % 100 AS INTEGER) AS century, w1, w2, CAST(count(*) AS INTEGER) AS k FROM by_decade GROUP BY ALL)
SELECT u.century, u.w1, u.w2, u.occurrences, b.century IS NOT NULL AS in_century, coalesce(d.k, 0) AS decades, coalesce(y.k, 0) AS years,
       u.decades_used, u.years_used
FROM u LEFT JOIN by_century b USING (century, w1, w2) LEFT JOIN d USING (century, w1, w2) LEFT JOIN y USING (century, w1, w2)
WHERE b.century IS NOT NULL OR d.k IS NOT NULL OR y.k IS NOT NULL"""

USAGE_BREAKS_SQL = _SELECTED + """,
y AS (SELECT year, sum(occurrences)::DOUBLE AS n FROM clean GROUP BY year HAVING sum(occurrences) > 0),
b AS (SELECT year, sum(n) OVER (ORDER BY year) - n AS before, sum(n) OVER () AS total FROM y QUALIFY row_number() OVER (ORDER BY year) > 1),
p AS (SELECT w1, w2, year, sum(occurrences)::DOUBLE AS c FROM clean SEMI JOIN sel USING (w1, w2) GROUP BY ALL),
k AS (SELECT w1, w2, sum(c) AS k FROM p GROUP BY ALL),
u AS (SELECT k.w1, k.w2, k.k, b.year, b.before, b.total, coalesce(sum(p.c), 0) AS used
      FROM k CROSS JOIN b LEFT JOIN p ON p.w1 = k.w1 AND p.w2 = k.w2 AND p.year < b.year GROUP BY ALL),
g AS (SELECT *, 2 * (CASE WHEN used > 0 THEN used * ln(used * total / (k * before)) ELSE 0 END
                     + CASE WHEN k > used THEN (k - used) * ln((k - used) * total / (k * (total - before))) ELSE 0 END
                     + CASE WHEN before > used THEN (before - used) * ln((before - used) * total / ((total - k) * before)) ELSE 0 END
                     + CASE WHEN total - before - k + used > 0
                            THEN (total - before - k + used) * ln((total - before - k + used) * total / ((total - k) * (total - before))) ELSE 0 END) AS g
      FROM u),
h AS (SELECT *, max(g) OVER (PARTITION BY w1, w2) AS best FROM g)
SELECT w1, w2, CAST(min(year) AS INTEGER) AS break_year, any_value(best) AS log_likelihood,
       arg_min(used / before, year) AS share_before, arg_min((k - used) / (total - before), year) AS share_since
FROM h WHERE g >= best * (1 - 1e-6) GROUP BY w1, w2"""


def _kept_decades(rows: DataFrame) -> DataFrame:
    return rows.select("decade").distinct()


def decade_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per decade: kept rows, n, pairs, scored pairs, selected pairs and the NPMI sum."""
    pairs = cut_lineage(coll.clean_rows(spark, base).groupBy("decade", "w1", "w2")
                        .agg(F.sum("occurrences").alias("c12"), F.count("*").alias("rows")))
    kept = pairs.groupBy("decade").agg(F.sum("rows").alias("kept_rows"), F.sum("c12").alias("n"), F.count("*").alias("pairs"))
    chosen = scoring.passes_absolute(coll.MIN_NPMI) | scoring.passes_relative(coll.REL_MIN_NPMI)
    scores = (scoring.relative_scores(scoring.scored_pairs(stats_op(pairs.drop("rows"))))
              .groupBy("decade").agg(F.count("*").alias("scored"), F.count(F.when(chosen, 1)).alias("selected"), F.first("sum_npmi").alias("sum_npmi")))
    zero = F.lit(0).cast("bigint")
    return (kept.join(scores, "decade", "left")
            .select("decade", "kept_rows", "n", "pairs", F.coalesce("scored", zero).alias("scored"),
                    F.coalesce("selected", zero).alias("selected"), "sum_npmi"))


def decade_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Decades between the first and last with kept rows that have none."""
    rows = cut_lineage(_kept_decades(coll.clean_rows(spark, base)))     # one row per decade
    bounds = rows.agg(F.min("decade").alias("lo"), F.max("decade").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "decade int, well_formed_rows bigint")
    # The decade range is generated by a distributed range, not in one task.
    decades = spark.range(bounds["lo"], bounds["hi"] + 1, 10).select(
        F.col("id").cast("int").alias("decade"))
    well_formed = (typed_ngrams(spark, base).groupBy(decade_of("year").alias("decade"))
                   .agg(F.count("*").alias("well_formed_rows")))
    return (decades.join(rows, "decade", "left_anti")
            .join(well_formed, "decade", "left")
            .select("decade", F.coalesce("well_formed_rows", F.lit(0).cast("bigint"))
                    .alias("well_formed_rows")))


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Collocations per decade for every point of the threshold grid, in one pass."""
    rel = scoring.relative_scores(coll.scored_of(coll.clean_rows(spark, base)))
    grid = [(m, r) for m in SWEEP_MIN_NPMI for r in SWEEP_REL_MIN_NPMI]
    counts = rel.groupBy("decade").agg(*[
        F.count(F.when(scoring.passes_absolute(m) | scoring.passes_relative(r), 1)).alias(f"c{i}")
        for i, (m, r) in enumerate(grid)])
    points = F.array(*[F.struct(F.lit(m).alias("min_npmi"), F.lit(r).alias("rel_min_npmi"),
                                F.col(f"c{i}").alias("selected"))
                       for i, (m, r) in enumerate(grid)])
    return (counts.select("decade", F.inline(points))
            .select("min_npmi", "rel_min_npmi", "decade", "selected"))


def collocation_trajectory(spark: SparkSession, base: str) -> DataFrame:
    """For every pair ever selected: first and last decade, count, best score and decade."""
    return trends.trajectories(coll.extract_collocations(spark, base))


def _selected_and_scored(spark: SparkSession, base: str):
    """(kept decades, scored pairs, selected pairs), from pair counts and scores that are stored once."""
    pairs = cut_lineage(pair_counts(coll.clean_rows(spark, base)))
    scored = scoring.relative_scores(scoring.scored_pairs(stats_op(pairs)))
    return _kept_decades(pairs), scored, scoring.select_collocations(scored, coll.MIN_NPMI, coll.REL_MIN_NPMI)


def emerging_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Pairs selected in a decade but not in the decade before."""
    decades, scored, selected = _selected_and_scored(spark, base)
    return trends.emerging(selected, scored, decades)


def vanishing_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Pairs selected in a decade that are no longer selected in the next."""
    decades, scored, selected = _selected_and_scored(spark, base)
    return trends.vanishing(selected, scored, decades)


def collocation_time_scales(spark: SparkSession, base: str) -> DataFrame:
    """Per century: which pairs are collocations by the year, by the decade and by the century."""
    pairs = cut_lineage(pair_counts_by_scale(coll.clean_rows(spark, base)))
    chosen = scoring.collocations(stats_op(pairs, SCALE), coll.MIN_NPMI, coll.REL_MIN_NPMI, SCALE)
    return trends.time_scales(pairs, chosen)


def usage_breaks(spark: SparkSession, base: str) -> DataFrame:
    """For every pair that is ever a collocation, the year in which its use changed most."""
    years = cut_lineage(pair_counts(coll.clean_rows(spark, base), ["year"]))
    decades = pair_counts(years.withColumn("decade", decade_of("year")), count_col="c12")
    return breaks.usage_breaks(years, scoring.collocations(stats_op(decades), coll.MIN_NPMI, coll.REL_MIN_NPMI))


def word_partners(spark: SparkSession, base: str) -> DataFrame:
    """Each first word's three strongest second words per decade."""
    return trends.partners(coll.extract_collocations(spark, base), PARTNERS)


def reversed_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Word pairs scored in both orders within a decade."""
    return trends.reversed_pairs(coll.scored_of(coll.clean_rows(spark, base)))


def self_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Scored pairs of a word with itself."""
    return trends.self_pairs(coll.scored_of(coll.clean_rows(spark, base)))


def case_variant_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs scored under several capitalizations, with the best-scoring form."""
    return trends.case_variants(coll.scored_of(coll.clean_rows(spark, base)))


def exclusive_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Fixed expressions whose words occur only with each other."""
    return (scoring.exclusive_pairs(coll.pair_statistics(spark, base))
            .select("decade", "w1", "w2", "c12", "n"))


def overflow_counts(spark: SparkSession, base: str) -> DataFrame:
    """Pairs whose c12, c1, c2 or n exceeds the 32-bit range."""
    stats = coll.pair_statistics(spark, base)
    return (stats.where(F.greatest("c12", "c1", "c2", "n") > INT32_MAX)
            .select("decade", "w1", "w2", "c12", "c1", "c2", "n"))


def merged_token_words(spark: SparkSession, base: str) -> DataFrame:
    """Alphabetic words over 40 characters, usually merged by scanning errors."""
    return trends.long_words(coll.clean_rows(spark, base), LONG_WORD + 1)


def vocabulary_growth(spark: SparkSession, base: str) -> DataFrame:
    """Distinct kept words per decade and how many are new."""
    return trends.vocabulary_growth(coll.clean_rows(spark, base))


def word_company_drift(spark: SparkSession, base: str) -> DataFrame:
    """How much of the company a word keeps it had in the decade before."""
    return trends.company_drift(pair_counts(coll.clean_rows(spark, base)))


def format_report(spark: SparkSession, base: str) -> DataFrame:
    """The ten-per-decade report text, one row per decade."""
    return report_ops.format_report(coll.top10_report(spark, base))


def stage_stats(spark: SparkSession, base: str) -> DataFrame:
    """Lines and UTF-8 bytes each stage of the full run writes."""
    stats = cut_lineage(coll.statistics_of(coll.clean_rows(spark, base)))
    scores = scoring.relative_scores(scoring.scored_pairs(stats))
    line = stage_line(SCORES, java_double_string)
    chosen = scoring.passes_absolute(coll.MIN_NPMI) | scoring.passes_relative(coll.REL_MIN_NPMI)
    return (report_ops.stage_sizes(stats, {"pair_counts": stage_line(PAIR_COUNTS), "left_marginal": stage_line(LEFT_MARGINAL)})
            .unionByName(report_ops.stage_sizes(scores, {"scored": line, "selected": F.when(chosen, line)})))
