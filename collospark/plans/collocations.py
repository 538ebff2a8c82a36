"""The collocation run and each of its steps as a job over a folder of tables.

raw records -> typed rows -> clean rows (ASCII words, no stop words) ->
pair counts -> marginals and totals -> pruning and NPMI -> per-period score
sums -> absolute-or-relative selection -> ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.functions.text import century_of, decade_of
from collospark.operators import counts, filters, ranking, scoring, spelling
from collospark.operators.counts import DECADE
from collospark.session import cut_lineage
from collospark.sources.ngram_lines import ingest_ngram_lines as ingest
from collospark.sources.stages import write_ranked_lines
from collospark.plans.ingest import (
    ENG_STOPWORDS_CTE,
    PARSED_LINES_CTE,
    english_stopwords,
    typed_ngrams,
)

# Thresholds of the full run: npmi >= 0.5 or a share >= 0.001 of the period's sum.
MIN_NPMI = 0.5
REL_MIN_NPMI = 0.001
# Thresholds of the branch-by-branch selection view.
SELECT_MIN_NPMI = 0.9
SELECT_REL_MIN_NPMI = 0.001
TOP_K = 25
REPORT_K = 10


# ---------------------------------------------------------------- DataFrame level

def clean_rows(spark: SparkSession, base: str) -> DataFrame:
    return filters.clean_bigrams(typed_ngrams(spark, base), english_stopwords(spark, base))


def statistics_of(rows: DataFrame, group=DECADE) -> DataFrame:
    """(group, w1, w2, c12, n, c1, c2) of clean rows."""
    return counts.pair_statistics(counts.pair_counts(rows, group), group)


def scored_of(rows: DataFrame, group=DECADE) -> DataFrame:
    return scoring.scored_pairs(statistics_of(rows, group))


def collocations_of(rows: DataFrame, group=DECADE, min_npmi: float = MIN_NPMI,
                    rel_min_npmi: float = REL_MIN_NPMI) -> DataFrame:
    """(group, w1, w2, npmi) of the selected pairs of clean rows."""
    group = list(group)
    return (scoring.collocations(statistics_of(rows, group), min_npmi, rel_min_npmi, group)
            .select(*group, "w1", "w2", "npmi"))


def count_bigrams(lines: DataFrame, stopwords: DataFrame, group=DECADE) -> DataFrame:
    """Raw records to per-period pair counts with the period total: (group, w1, w2, c12, n).

    Parsing, the well-formed test, the alphabet and stop-word filters, the pair
    sums and the period totals, as one plan.
    """
    group = list(group)
    pairs = counts.pair_counts(filters.clean_bigrams(ingest(lines), stopwords), group)
    return pairs.join(F.broadcast(counts.period_totals(pairs, group)), group)      # one row per period


def score_bigrams(pairs: DataFrame, group=DECADE) -> DataFrame:
    """Pair counts (group, w1, w2, c12) to scored pairs: marginals, pruning and NPMI."""
    group = list(group)
    return scoring.scored_pairs(counts.pair_statistics(pairs.select(*group, "w1", "w2", "c12"), group))


def extract_collocations_from_lines(lines: DataFrame, stopwords: DataFrame,
                                    min_npmi: float = MIN_NPMI,
                                    rel_min_npmi: float = REL_MIN_NPMI,
                                    group=DECADE) -> DataFrame:
    """Raw records and a stop list (word column) to the selected pairs of each period."""
    rows = filters.clean_bigrams(ingest(lines), stopwords)
    return collocations_of(rows, group, min_npmi, rel_min_npmi)


# ---------------------------------------------------------------- check SQL for DuckDB

def _clean_ctes(period_expr: str = "year - (year % 10)", period: str = "decade") -> str:
    return ("WITH " + PARSED_LINES_CTE + "," + ENG_STOPWORDS_CTE + f""",
clean AS (
  SELECT record_id, CAST({period_expr} AS INTEGER) AS {period}, year, w1, w2,
         match_count AS occurrences
  FROM typed
  WHERE regexp_full_match(w1, '[a-zA-Z]+') AND regexp_full_match(w2, '[a-zA-Z]+')
    AND w1 NOT IN (SELECT word FROM stop_eng) AND w2 NOT IN (SELECT word FROM stop_eng))""")


def _scoring_ctes(period_expr: str = "year - (year % 10)", period: str = "decade") -> str:
    return _clean_ctes(period_expr, period) + f""",
pairs AS (SELECT {period}, w1, w2, CAST(sum(occurrences) AS BIGINT) AS c12
          FROM clean GROUP BY ALL),
stats AS (
  SELECT {period}, w1, w2, c12,
         CAST(sum(c12) OVER (PARTITION BY {period}) AS BIGINT) AS n,
         CAST(sum(c12) OVER (PARTITION BY {period}, w1) AS BIGINT) AS c1,
         CAST(sum(c12) OVER (PARTITION BY {period}, w2) AS BIGINT) AS c2
  FROM pairs),
scored AS (
  SELECT *, ln(c12) + ln(n) - ln(c1) - ln(c2) AS pmi, c12 / n AS p,
         (ln(c12) + ln(n) - ln(c1) - ln(c2)) / -ln(c12 / n) AS npmi
  FROM stats
  WHERE c12 >= 2 AND NOT (c12 = c1 AND c12 = c2) AND c12 <> n
    AND CAST(c12 AS HUGEINT) * n <> CAST(c1 AS HUGEINT) * c2),
totals AS (SELECT {period}, sum(npmi) AS sum_npmi, count(*) AS scored FROM scored GROUP BY ALL),
rel AS (
  SELECT s.*, t.sum_npmi,
         CASE WHEN t.sum_npmi <> 0 THEN s.npmi / t.sum_npmi
              WHEN s.npmi > 0 THEN 'inf'::DOUBLE
              WHEN s.npmi < 0 THEN '-inf'::DOUBLE
              ELSE 'nan'::DOUBLE END AS rel_npmi
  FROM scored s JOIN totals t USING ({period}))"""


def _selected_sql(min_npmi: float, rel_min_npmi: float, period_expr: str = "year - (year % 10)",
                  period: str = "decade") -> str:
    return _scoring_ctes(period_expr, period) + f"""
SELECT {period}, w1, w2, npmi FROM rel
WHERE npmi >= {min_npmi} OR (NOT isnan(rel_npmi) AND rel_npmi >= {rel_min_npmi})"""


CLEAN_BIGRAMS_SQL = _clean_ctes() + "\nSELECT record_id, decade, year, w1, w2, occurrences FROM clean"

FILTER_ALPHABETIC_SQL = ("WITH " + PARSED_LINES_CTE + """
SELECT record_id, w1, w2, year, match_count FROM typed
WHERE regexp_full_match(w1, '[a-zA-Z]+') AND regexp_full_match(w2, '[a-zA-Z]+')""")

REMOVE_STOPWORDS_SQL = ("WITH " + PARSED_LINES_CTE + "," + ENG_STOPWORDS_CTE + """
SELECT record_id, w1, w2, year, match_count FROM typed
WHERE w1 NOT IN (SELECT word FROM stop_eng) AND w2 NOT IN (SELECT word FROM stop_eng)""")

PERIOD_TOTALS_SQL = _clean_ctes() + """
SELECT decade, CAST(sum(occurrences) AS BIGINT) AS n, count(*) AS kept_rows,
       count(DISTINCT (w1, w2)) AS pairs
FROM clean GROUP BY decade"""

LEFT_MARGINALS_SQL = _clean_ctes() + """
SELECT decade, w1, CAST(sum(occurrences) AS BIGINT) AS c1 FROM clean GROUP BY decade, w1"""

RIGHT_MARGINALS_SQL = _clean_ctes() + """
SELECT decade, w2, CAST(sum(occurrences) AS BIGINT) AS c2 FROM clean GROUP BY decade, w2"""

PAIR_STATISTICS_SQL = _scoring_ctes() + "\nSELECT decade, w1, w2, c12, n, c1, c2 FROM stats"

COUNT_PAIRS_STAGE_SQL = _scoring_ctes() + "\nSELECT decade, w1, w2, c12, n FROM stats"

SCORED_PAIRS_SQL = _scoring_ctes() + "\nSELECT decade, w1, w2, c12, n, c1, c2, pmi, p, npmi FROM scored"

SCORE_TOTALS_SQL = _scoring_ctes() + "\nSELECT decade, sum_npmi, scored FROM totals"

RELATIVE_SCORES_SQL = _scoring_ctes() + "\nSELECT decade, w1, w2, npmi, rel_npmi FROM rel"

SELECT_COLLOCATIONS_SQL = _scoring_ctes() + f"""
SELECT decade, w1, w2, npmi, rel_npmi,
       npmi >= {SELECT_MIN_NPMI} AS passed_absolute,
       (NOT isnan(rel_npmi) AND rel_npmi >= {SELECT_REL_MIN_NPMI}) AS passed_relative
FROM rel
WHERE npmi >= {SELECT_MIN_NPMI} OR (NOT isnan(rel_npmi) AND rel_npmi >= {SELECT_REL_MIN_NPMI})"""

EXTRACT_COLLOCATIONS_SQL = _selected_sql(MIN_NPMI, REL_MIN_NPMI)

COLLOCATIONS_BY_YEAR_SQL = _selected_sql(MIN_NPMI, REL_MIN_NPMI, "year", "year").replace(
    "CAST(year AS INTEGER) AS year, year,", "CAST(year AS INTEGER) AS year,")

COLLOCATIONS_BY_CENTURY_SQL = _selected_sql(MIN_NPMI, REL_MIN_NPMI, "year - (year % 100)", "century")

SORT_COLLOCATIONS_SQL = ("WITH sel AS (" + EXTRACT_COLLOCATIONS_SQL + """)
SELECT decade, CAST(row_number() OVER (PARTITION BY decade
         ORDER BY round(npmi, 9) DESC, w1, w2) AS INTEGER) AS rank, w1, w2, npmi
FROM sel""")

TOP_K_COLLOCATIONS_SQL = _scoring_ctes() + f""",
ranked AS (
  SELECT decade, CAST(row_number() OVER (PARTITION BY decade
           ORDER BY round(npmi, 9) DESC, w1, w2) AS INTEGER) AS rank, w1, w2, npmi
  FROM scored)
SELECT * FROM ranked WHERE rank <= {TOP_K}"""

TOP10_REPORT_SQL = ("WITH sel AS (" + EXTRACT_COLLOCATIONS_SQL + f"""),
ranked AS (
  SELECT decade, CAST(row_number() OVER (PARTITION BY decade
           ORDER BY round(npmi, 9) DESC, w1, w2) AS INTEGER) AS rank, w1, w2, npmi
  FROM sel)
SELECT * FROM ranked WHERE rank <= {REPORT_K}""")

# Old words are matched with every way of reading some of their f as s by comparing letter by letter.
LONG_S_COLLOCATIONS_SQL = ("WITH " + PARSED_LINES_CTE + "," + ENG_STOPWORDS_CTE + """,
alpha AS (
  SELECT CAST(year - (year % 10) AS INTEGER) AS decade, year >= 1820 AS modern, w1, w2, match_count AS c FROM typed
  WHERE regexp_full_match(w1, '[a-zA-Z]+') AND regexp_full_match(w2, '[a-zA-Z]+')),
words AS (SELECT w1 AS word, modern, c FROM alpha UNION ALL SELECT w2, modern, c FROM alpha),
new AS (SELECT word, sum(c) AS total FROM words WHERE modern GROUP BY word),
old AS (SELECT DISTINCT word FROM words WHERE NOT modern AND contains(word, 'f')),
fits AS (
  SELECT old.word, x.word AS repaired, x.total FROM old LEFT JOIN new own ON own.word = old.word
  JOIN new x ON length(x.word) = length(old.word) AND x.word <> old.word AND x.total > coalesce(own.total, 0)
   AND replace(x.word, 'f', 's') = replace(old.word, 'f', 's')
   AND len(list_filter(range(1, length(old.word) + 1), lambda i: old.word[i] <> x.word[i] AND old.word[i] <> 'f')) = 0),
fix AS (SELECT word, arg_min(repaired, (-total, repaired)) AS repaired FROM fits GROUP BY word),
mended AS (
  SELECT decade, CASE WHEN modern THEN w1 ELSE coalesce(a.repaired, w1) END AS w1,
         CASE WHEN modern THEN w2 ELSE coalesce(b.repaired, w2) END AS w2, c,
         CASE WHEN NOT modern AND (a.repaired IS NOT NULL OR b.repaired IS NOT NULL) THEN c ELSE 0 END AS r
  FROM alpha LEFT JOIN fix a ON a.word = w1 LEFT JOIN fix b ON b.word = w2),
pairs AS (
  SELECT decade, w1, w2, CAST(sum(c) AS BIGINT) AS c12, CAST(sum(r) AS BIGINT) AS repaired FROM mended
  WHERE w1 NOT IN (SELECT word FROM stop_eng) AND w2 NOT IN (SELECT word FROM stop_eng) GROUP BY ALL),
stats AS (
  SELECT *, CAST(sum(c12) OVER (PARTITION BY decade) AS BIGINT) AS n, CAST(sum(c12) OVER (PARTITION BY decade, w1) AS BIGINT) AS c1,
         CAST(sum(c12) OVER (PARTITION BY decade, w2) AS BIGINT) AS c2 FROM pairs),
scored AS (
  SELECT *, (ln(c12) + ln(n) - ln(c1) - ln(c2)) / -ln(c12 / n) AS npmi FROM stats
  WHERE c12 >= 2 AND NOT (c12 = c1 AND c12 = c2) AND c12 <> n AND CAST(c12 AS HUGEINT) * n <> CAST(c1 AS HUGEINT) * c2),
tot AS (SELECT decade, sum(npmi) AS s FROM scored GROUP BY decade)
SELECT decade, w1, w2, npmi, repaired FROM scored JOIN tot USING (decade)
WHERE npmi >= 0.5 OR (CASE WHEN s <> 0 THEN npmi / s WHEN npmi > 0 THEN 'inf'::DOUBLE WHEN npmi < 0 THEN '-inf'::DOUBLE END) >= 0.001""")


# ---------------------------------------------------------------- jobs

def clean_bigrams(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed English rows with alphabetic, non-stop words and their decade."""
    return clean_rows(spark, base)


def filter_alphabetic(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows whose two words are ASCII letters only; stop words kept."""
    return (filters.filter_alphabetic(typed_ngrams(spark, base))
            .select("record_id", "w1", "w2", "year", "match_count"))


def remove_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows without English stop words; no alphabet filter."""
    return (filters.remove_stopwords(typed_ngrams(spark, base), english_stopwords(spark, base))
            .select("record_id", "w1", "w2", "year", "match_count"))


def period_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per decade: n, kept rows and distinct pairs."""
    per_pair = (clean_rows(spark, base).groupBy("decade", "w1", "w2")
                .agg(F.sum("occurrences").alias("c12"), F.count("*").alias("_rows")))
    return per_pair.groupBy("decade").agg(
        F.sum("c12").alias("n"), F.sum("_rows").alias("kept_rows"),
        F.count("*").alias("pairs"))


def left_marginals(spark: SparkSession, base: str) -> DataFrame:
    """Per decade and first word: c1."""
    return counts.left_marginals(clean_rows(spark, base).withColumnRenamed("occurrences", "c12"))


def right_marginals(spark: SparkSession, base: str) -> DataFrame:
    """Per decade and second word: c2."""
    return counts.right_marginals(clean_rows(spark, base).withColumnRenamed("occurrences", "c12"))


def pair_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Every kept pair with c12, n, c1 and c2, before pruning."""
    return statistics_of(clean_rows(spark, base))


def count_pairs_stage(spark: SparkSession, base: str) -> DataFrame:
    """Step 1 on its own: per-decade pair counts with the decade total."""
    pairs = counts.pair_counts(clean_rows(spark, base))
    totals = F.broadcast(counts.period_totals(pairs))      # one row per decade
    return pairs.join(totals, "decade").select("decade", "w1", "w2", "c12", "n")


def scored_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs surviving pruning with pmi, p and npmi."""
    return (scored_of(clean_rows(spark, base))
            .select("decade", "w1", "w2", "c12", "n", "c1", "c2", "pmi", "p", "npmi"))


def score_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per decade: the NPMI sum the relative threshold divides by."""
    return scoring.score_totals(scored_of(clean_rows(spark, base)))


def relative_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each scored pair's share of its decade's NPMI sum."""
    return (scoring.relative_scores(scored_of(clean_rows(spark, base)))
            .select("decade", "w1", "w2", "npmi", "rel_npmi"))


def select_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The collocation test at (0.9, 0.001) with the branch each pair passed."""
    rel = scoring.relative_scores(scored_of(clean_rows(spark, base)))
    return (scoring.select_collocations(rel, SELECT_MIN_NPMI, SELECT_REL_MIN_NPMI,
                                        show_branches=True)
            .select("decade", "w1", "w2", "npmi", "rel_npmi", "passed_absolute",
                    "passed_relative"))


def extract_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Full run: raw records to the selected collocations of every decade."""
    return collocations_of(clean_rows(spark, base))


def collocations_by_year(spark: SparkSession, base: str) -> DataFrame:
    """The full run with single years as periods."""
    return collocations_of(clean_rows(spark, base).drop("decade"), ["year"])


def collocations_by_century(spark: SparkSession, base: str) -> DataFrame:
    """The full run with centuries as periods."""
    rows = clean_rows(spark, base).withColumn("century", century_of("year"))
    return collocations_of(rows, ["century"])


def long_s_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The full run after old words whose long s was read as f got their s back."""
    rows = filters.filter_alphabetic(typed_ngrams(spark, base)).withColumn("decade", decade_of("year"))
    pairs = cut_lineage(counts.pair_counts(rows, count_col="match_count"))
    mended = cut_lineage(filters.remove_stopwords(spelling.repair_pairs(pairs), english_stopwords(spark, base)))
    chosen = scoring.collocations(counts.pair_statistics(mended.drop("repaired")), MIN_NPMI, REL_MIN_NPMI)
    return (chosen.join(mended.select("decade", "w1", "w2", "repaired"), ["decade", "w1", "w2"])
            .select("decade", "w1", "w2", "npmi", "repaired"))


def sort_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Every collocation numbered by strength within its decade."""
    return ranking.sort_collocations(extract_collocations(spark, base))


def top_k_collocations(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """The k best scored pairs of each decade, no thresholds."""
    return ranking.top_k_collocations(scored_of(clean_rows(spark, base)), k)


def top10_report(spark: SparkSession, base: str) -> DataFrame:
    """The ten strongest collocations of each decade."""
    return ranking.top_k_collocations(extract_collocations(spark, base), REPORT_K)


def write_collocations(selected: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write selected pairs as ``decade w1 w2<TAB>npmi``, decades contiguous, strongest first.

    Refuses an existing path unless ``mode`` says otherwise.
    """
    write_ranked_lines(ranking.sort_collocations(selected), path, mode=mode)
