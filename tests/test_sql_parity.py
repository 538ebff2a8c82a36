"""Every job with check SQL matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from collospark.plans import analysis, collocations, corpora, ingest, judgments, pages, stages
from tests.conftest import data_dir, duck, same_rows

JOBS = {
    "ingest_ngram_lines": (ingest.ingest_ngram_lines, ingest.INGEST_NGRAM_LINES_SQL),
    "rejected_lines": (ingest.rejected_lines, ingest.REJECTED_LINES_SQL),
    "load_stopwords": (ingest.load_stopwords, ingest.LOAD_STOPWORDS_SQL),
    "stopword_list_audit": (ingest.stopword_list_audit, ingest.STOPWORD_LIST_AUDIT_SQL),
    "filter_loss_breakdown": (ingest.filter_loss_breakdown, ingest.FILTER_LOSS_BREAKDOWN_SQL),
    "clean_bigrams": (collocations.clean_bigrams, collocations.CLEAN_BIGRAMS_SQL),
    "filter_alphabetic": (collocations.filter_alphabetic, collocations.FILTER_ALPHABETIC_SQL),
    "remove_stopwords": (collocations.remove_stopwords, collocations.REMOVE_STOPWORDS_SQL),
    "period_totals": (collocations.period_totals, collocations.PERIOD_TOTALS_SQL),
    "left_marginals": (collocations.left_marginals, collocations.LEFT_MARGINALS_SQL),
    "right_marginals": (collocations.right_marginals, collocations.RIGHT_MARGINALS_SQL),
    "pair_statistics": (collocations.pair_statistics, collocations.PAIR_STATISTICS_SQL),
    "count_pairs_stage": (collocations.count_pairs_stage, collocations.COUNT_PAIRS_STAGE_SQL),
    "scored_pairs": (collocations.scored_pairs, collocations.SCORED_PAIRS_SQL),
    "score_totals": (collocations.score_totals, collocations.SCORE_TOTALS_SQL),
    "relative_scores": (collocations.relative_scores, collocations.RELATIVE_SCORES_SQL),
    "select_collocations": (collocations.select_collocations, collocations.SELECT_COLLOCATIONS_SQL),
    "extract_collocations": (collocations.extract_collocations, collocations.EXTRACT_COLLOCATIONS_SQL),
    "collocations_by_year": (collocations.collocations_by_year, collocations.COLLOCATIONS_BY_YEAR_SQL),
    "collocations_by_century": (collocations.collocations_by_century,
                                collocations.COLLOCATIONS_BY_CENTURY_SQL),
    "sort_collocations": (collocations.sort_collocations, collocations.SORT_COLLOCATIONS_SQL),
    "top_k_collocations": (collocations.top_k_collocations, collocations.TOP_K_COLLOCATIONS_SQL),
    "top10_report": (collocations.top10_report, collocations.TOP10_REPORT_SQL),
    "validate_launch_args": (stages.validate_launch_args, stages.VALIDATE_LAUNCH_ARGS_SQL),
    "read_stage_lines": (stages.read_stage_lines, stages.READ_STAGE_LINES_SQL),
    "left_marginal_stage": (stages.left_marginal_stage, stages.LEFT_MARGINAL_STAGE_SQL),
    "score_stage": (stages.score_stage, stages.SCORE_STAGE_SQL),
    "select_stage": (stages.select_stage, stages.SELECT_STAGE_SQL),
    "restart_from_scores": (stages.restart_from_scores, stages.RESTART_FROM_SCORES_SQL),
    "restart_from_counts": (stages.restart_from_counts, stages.RESTART_FROM_COUNTS_SQL),
    "reselect_saved_scores": (stages.reselect_saved_scores, stages.RESELECT_SAVED_SCORES_SQL),
    "collocation_time_scales": (analysis.collocation_time_scales, analysis.COLLOCATION_TIME_SCALES_SQL),
    "usage_breaks": (analysis.usage_breaks, analysis.USAGE_BREAKS_SQL),
    "fiction_markers": (corpora.fiction_markers, corpora.FICTION_MARKERS_SQL),
    "book_dating": (pages.book_dating, pages.BOOK_DATING_SQL),
    "decade_summary": (analysis.decade_summary, analysis.DECADE_SUMMARY_SQL),
    "decade_coverage": (analysis.decade_coverage, analysis.DECADE_COVERAGE_SQL),
    "threshold_sweep": (analysis.threshold_sweep, analysis.THRESHOLD_SWEEP_SQL),
    "collocation_trajectory": (analysis.collocation_trajectory, analysis.COLLOCATION_TRAJECTORY_SQL),
    "emerging_collocations": (analysis.emerging_collocations, analysis.EMERGING_COLLOCATIONS_SQL),
    "vanishing_collocations": (analysis.vanishing_collocations, analysis.VANISHING_COLLOCATIONS_SQL),
    "word_partners": (analysis.word_partners, analysis.WORD_PARTNERS_SQL),
    "reversed_pairs": (analysis.reversed_pairs, analysis.REVERSED_PAIRS_SQL),
    "self_pairs": (analysis.self_pairs, analysis.SELF_PAIRS_SQL),
    "case_variant_pairs": (analysis.case_variant_pairs, analysis.CASE_VARIANT_PAIRS_SQL),
    "exclusive_pairs": (analysis.exclusive_pairs, analysis.EXCLUSIVE_PAIRS_SQL),
    "overflow_counts": (analysis.overflow_counts, analysis.OVERFLOW_COUNTS_SQL),
    "merged_token_words": (analysis.merged_token_words, analysis.MERGED_TOKEN_WORDS_SQL),
    "vocabulary_growth": (analysis.vocabulary_growth, analysis.VOCABULARY_GROWTH_SQL),
    "corpus_release_upsert": (corpora.corpus_release_upsert, corpora.CORPUS_RELEASE_UPSERT_SQL),
    "release_count_changes": (corpora.release_count_changes, corpora.RELEASE_COUNT_CHANGES_SQL),
    "filter_language": (corpora.filter_language, corpora.FILTER_LANGUAGE_SQL),
    "collocations_by_corpus": (corpora.collocations_by_corpus, corpora.COLLOCATIONS_BY_CORPUS_SQL),
    "shared_genre_collocations": (corpora.shared_genre_collocations,
                                  corpora.SHARED_GENRE_COLLOCATIONS_SQL),
    "page_bigrams": (pages.page_bigrams, pages.PAGE_BIGRAMS_SQL),
    "page_collocations": (pages.page_collocations, pages.PAGE_COLLOCATIONS_SQL),
    "duplicate_page_scans": (pages.duplicate_page_scans, pages.DUPLICATE_PAGE_SCANS_SQL),
    "collocation_concordance": (pages.collocation_concordance, pages.COLLOCATION_CONCORDANCE_SQL),
    "word_company_drift": (analysis.word_company_drift, analysis.WORD_COMPANY_DRIFT_SQL),
    "long_s_collocations": (collocations.long_s_collocations, collocations.LONG_S_COLLOCATIONS_SQL),
    "measure_comparison": (judgments.measure_comparison, judgments.MEASURE_COMPARISON_SQL),
    "judge_agreement": (judgments.judge_agreement, judgments.JUDGE_AGREEMENT_SQL),
    "judged_precision": (judgments.judged_precision, judgments.JUDGED_PRECISION_SQL),
}
# The odd folder has nulls, repeated rows and repeated keys; the core jobs run on both.
ODD = ["ingest_ngram_lines", "rejected_lines", "load_stopwords", "clean_bigrams", "pair_statistics",
       "scored_pairs", "extract_collocations", "sort_collocations", "read_stage_lines",
       "restart_from_counts", "corpus_release_upsert", "filter_language", "page_bigrams",
       "duplicate_page_scans", "judge_agreement", "decade_summary", "collocation_concordance",
       "word_company_drift", "long_s_collocations", "measure_comparison"]
CASES = [(name, "sf0.001") for name in JOBS] + [(name, "odd") for name in ODD]


@pytest.fixture(scope="module")
def connections():
    return {folder: duck(data_dir(folder)) for folder in ("sf0.001", "odd")}


@pytest.mark.parametrize("name, folder", CASES)
def test_matches_sql(spark, connections, name, folder):
    job, sql = JOBS[name]
    got = job(spark, data_dir(folder)).collect()
    expected = connections[folder].execute(sql).fetchall()
    assert same_rows(got, expected), name
